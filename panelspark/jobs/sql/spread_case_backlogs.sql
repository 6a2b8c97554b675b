WITH counts AS (
    SELECT country_code, date_reported, new_cases FROM clean_cases WHERE country_code IS NOT NULL
),
silences AS (
    SELECT country_code, min(date_reported) AS first_day, max(date_reported) + 1 AS catch_up_day, count(*) + 1 AS days
    FROM (
        SELECT *, date_reported - (row_number() OVER (PARTITION BY country_code ORDER BY date_reported))::INTEGER AS run
        FROM counts
        WHERE new_cases = 0
    )
    GROUP BY country_code, run
),
backlogs AS (
    SELECT s.*, c.new_cases AS backlog
    FROM silences s
    JOIN counts c ON c.country_code = s.country_code AND c.date_reported = catch_up_day
    WHERE c.new_cases IS NOT NULL
)
SELECT
    c.*,
    coalesce((backlog + (date_reported - first_day)) // days, new_cases) AS spread_cases,
    false AS below_floor
FROM counts c
LEFT JOIN backlogs b ON b.country_code = c.country_code AND date_reported BETWEEN first_day AND catch_up_day
