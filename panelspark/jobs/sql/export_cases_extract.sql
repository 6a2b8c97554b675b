SELECT
    row_number() OVER (ORDER BY country_code, date_reported, weekly_pct_growth_cases, weekly_pct_growth_deaths) - 1
        AS row_index,
    date_reported,
    nullif(f.country_code, '') AS country_code,
    nullif(country_name, '') AS country_name,
    new_cases_per_million,
    cumulative_cases_per_million,
    weekly_pct_growth_cases,
    cumulative_deaths_per_million,
    new_deaths_per_million,
    weekly_pct_growth_deaths
FROM build_cases_deaths f
