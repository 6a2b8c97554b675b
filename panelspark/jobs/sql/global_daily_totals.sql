WITH days AS (
    SELECT unnest(generate_series(min(date_reported), max(date_reported), INTERVAL 1 DAY))::DATE AS day FROM cases_deaths
),
totals AS (
    SELECT
        day AS date_reported,
        count(c.new_cases) AS reporting,
        coalesce(sum(c.new_cases), 0)::BIGINT AS new_cases,
        coalesce(sum(c.new_deaths), 0)::BIGINT AS new_deaths
    FROM days
    LEFT JOIN clean_cases c ON c.date_reported = day
    GROUP BY day
)
SELECT
    *,
    CASE WHEN count(*) OVER week > 5 THEN (sum(COLUMNS('^new_(.*)')) OVER week)::BIGINT END AS "weekly_\1",
    (sum(COLUMNS('^new_(.*)')) OVER (ORDER BY date_reported))::BIGINT AS "running_\1"
FROM totals
WINDOW week AS (ORDER BY date_reported ROWS 6 PRECEDING)
