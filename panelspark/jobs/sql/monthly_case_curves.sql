-- Each code's cases in every month that occurs in the feed.
WITH months AS (
    SELECT country_code, date_trunc('month', date_reported) AS month, sum(new_cases) AS cases
    FROM clean_cases
    GROUP BY ALL
)
SELECT country_code, month, coalesce(cases, 0)::BIGINT AS cases
FROM (SELECT DISTINCT country_code FROM months WHERE country_code IS NOT NULL)
CROSS JOIN (SELECT DISTINCT month FROM months)
LEFT JOIN months USING (country_code, month)
