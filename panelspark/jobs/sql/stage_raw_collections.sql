SELECT * REPLACE (
    nullif(country, '') AS country, nullif(country_code, '') AS country_code, nullif(who_region, '') AS who_region
)
FROM cases_deaths
