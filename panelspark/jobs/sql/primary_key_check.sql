WITH all_keys(dataset, date_text, code) AS (
    SELECT 'cases_deaths', date_reported::VARCHAR, country_code FROM cases_deaths
    UNION ALL SELECT 'vaccinations', date::VARCHAR, location_key FROM vaccinations
    UNION ALL SELECT 'government_measures', date, countrycode FROM government_measures
    UNION ALL SELECT 'build_cases_deaths', date_reported::VARCHAR, country_code FROM build_cases_deaths
    UNION ALL SELECT 'build_vaccinations', date::VARCHAR, country_code FROM build_vaccinations
)
SELECT *, count(*) AS row_count, CASE WHEN code IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM all_keys
GROUP BY dataset, date_text, code
HAVING code IS NULL OR count(*) > 1
