WITH daily_rows AS (
    SELECT 'cases_deaths' AS table_name, country_code AS code, date_reported AS day FROM build_cases_deaths
    UNION ALL
    SELECT 'vaccinations', country_code, date FROM build_vaccinations
    UNION ALL
    SELECT 'government_measures', countrycode, date FROM build_government_measures
)
SELECT
    table_name,
    count(day) AS row_count,
    count(day) FILTER (l.alpha_3 IS NULL) AS without_location,
    count(day) FILTER (c.date IS NULL) AS without_calendar_day,
    count(day) FILTER (f.country_code IS NULL) AS without_case_row
FROM (VALUES ('cases_deaths'), ('vaccinations'), ('government_measures')) daily_tables(table_name)
LEFT JOIN daily_rows USING (table_name)
LEFT JOIN build_location_dim l ON l.alpha_3 = code
LEFT JOIN calendar_days c ON c.date = day
LEFT JOIN (SELECT DISTINCT country_code, date_reported FROM build_cases_deaths) f
    ON f.country_code = code AND f.date_reported = day
GROUP BY table_name
