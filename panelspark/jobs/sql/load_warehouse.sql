WITH counts AS (
    SELECT 'cases_deaths' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM build_cases_deaths
    UNION ALL BY NAME
    SELECT 'vaccinations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM build_vaccinations
    UNION ALL BY NAME
    SELECT 'government_measures' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM build_government_measures
    UNION ALL BY NAME
    SELECT 'location' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM build_location_dim
    UNION ALL BY NAME
    SELECT 'time_table' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM calendar_days
)
SELECT table_name, column_name, row_count, known_values
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE known_values)
