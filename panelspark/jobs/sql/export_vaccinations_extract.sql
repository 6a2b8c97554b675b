SELECT
    row_number() OVER (ORDER BY country_code, date) - 1 AS row_index,
    date,
    nullif(v.country_code, '') AS country_code,
    nullif(country_name, '') AS country_name,
    new_vaccine_doses_administered_per_hundred,
    cumulative_vaccine_doses_administered_per_hundred
FROM build_vaccinations v
