WITH ranked AS (
    SELECT
        date_reported,
        (row_number() OVER (PARTITION BY date_reported ORDER BY weekly_cases_per_million DESC, country_code))::INTEGER
            AS rank,
        country_code,
        weekly_cases_per_million
    FROM located_case_fact
    WHERE weekly_cases_per_million IS NOT NULL
)
SELECT today.*, earlier.rank AS rank_week_before
FROM ranked today
LEFT JOIN ranked earlier ON earlier.country_code = today.country_code AND earlier.date_reported = today.date_reported - 7
WHERE today.rank <= 10
