WITH usable AS (
    SELECT
        country_code,
        date_reported,
        list(new_cases::DOUBLE) FILTER (new_cases IS NOT NULL) OVER (PARTITION BY country_code ORDER BY date_reported)
            AS history
    FROM clean_cases
    WHERE country_code IS NOT NULL
)
SELECT
    country_code,
    date_reported,
    CASE WHEN len(history) > 0 THEN list_reduce(history, lambda trend, value: 0.25 * value + 0.75 * trend) END
        AS smoothed_cases
FROM usable
