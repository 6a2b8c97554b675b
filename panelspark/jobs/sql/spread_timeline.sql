WITH reached AS (
    SELECT
        l.alpha_3 AS country_code,
        l.region,
        min(date_reported) FILTER (cumulative_cases > 0) AS first_case,
        min(date_reported) FILTER (cumulative_deaths > 0) AS first_death
    FROM cases_deaths c
    JOIN build_location_dim l ON l.alpha_2 = c.country_code
    GROUP BY ALL
)
SELECT
    *,
    (first_case - min(first_case) OVER ())::INTEGER AS days_after_first,
    (rank() OVER (PARTITION BY region ORDER BY first_case))::INTEGER AS region_rank
FROM reached
WHERE first_case IS NOT NULL
