WITH delays AS (
    SELECT DISTINCT update_id, country_code, date_reported, (published_at::DATE - date_reported)::INTEGER AS delay
    FROM case_updates
)
SELECT
    country_code,
    count(*) AS updates,
    count(DISTINCT date_reported) AS revised_days,
    avg(delay) AS mean_delay,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY country_code
