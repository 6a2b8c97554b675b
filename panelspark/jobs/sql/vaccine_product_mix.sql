WITH months AS (
    SELECT
        location_key,
        date_trunc('month', date)::DATE AS month_start,
        measure[-1] AS product,
        count(*)::INTEGER AS days,
        sum(value)::BIGINT AS doses
    FROM (UNPIVOT (SELECT DISTINCT * FROM vaccinations) ON COLUMNS('^new_doses_product') INTO NAME measure VALUE value)
    WHERE location_key IS NOT NULL AND value >= 0
    GROUP BY ALL
)
SELECT *, doses / nullif(sum(doses) OVER (PARTITION BY location_key, month_start), 0) AS share FROM months
