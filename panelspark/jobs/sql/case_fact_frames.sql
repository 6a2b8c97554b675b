-- The padded frames of all six maps of cases and deaths.
WITH classed AS (
    SELECT v.measure, date_reported::VARCHAR AS frame, country_code, value, coalesce(category, 'missing data') AS category
    FROM build_cases_deaths UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS('^(new|cumulative)_.*_per_million|pct_growth'))
    ) v
    LEFT JOIN map_class_bounds c ON c.measure = v.measure AND value >= low AND value < high
)
SELECT *, false AS is_padding FROM classed
UNION ALL
SELECT measure, frame, NULL, NULL, category, true
FROM (SELECT DISTINCT frame FROM classed), (SELECT DISTINCT measure, category FROM classed)
