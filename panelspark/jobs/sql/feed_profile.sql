WITH cells AS (
    SELECT 'cases_deaths' AS feed, measure, country_code AS place, date_reported AS date, value
    FROM (FROM (SELECT 1) LEFT JOIN cases_deaths ON true)
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(new|cumulative)_')))
    UNION ALL
    SELECT 'vaccinations', measure, location_key, date, value
    FROM (FROM (SELECT 1) LEFT JOIN vaccinations ON true)
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(new|cumulative)_')))
)
SELECT
    feed,
    measure,
    count(date) AS row_count,
    count(date) - count(value) AS null_values,
    count(*) FILTER (value < 0) AS negative_values,
    count(DISTINCT [place]) FILTER (value IS NOT NULL) AS places,
    min(date) FILTER (value IS NOT NULL) AS first_date,
    max(date) FILTER (value IS NOT NULL) AS last_date,
    min(value) AS min_value,
    max(value) AS max_value
FROM cells
GROUP BY ALL
