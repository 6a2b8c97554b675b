WITH grid AS (
    SELECT unnest(['USA', 'FRA', 'ITA', 'DEU', 'GBR', 'RUS', 'BRA', 'IND']) AS country_code, day::DATE AS date
    FROM (SELECT unnest(generate_series(min(date_reported), max(date_reported), INTERVAL 1 DAY)) AS day FROM cases_deaths)
)
SELECT g.*, new_deaths_per_million, cumulative_vaccine_doses_administered_per_hundred, new_cases_per_million
FROM grid g
LEFT JOIN build_cases_deaths f ON f.country_code = g.country_code AND f.date_reported = g.date
LEFT JOIN build_vaccinations v ON v.country_code = g.country_code AND v.date = g.date
