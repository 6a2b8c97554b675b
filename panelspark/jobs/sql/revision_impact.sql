WITH steps AS (
    SELECT
        *,
        coalesce(CASE WHEN NOT withdrawn THEN new_cases END, 0) AS cases,
        coalesce(CASE WHEN NOT withdrawn THEN new_deaths END, 0) AS deaths
    FROM case_revision_history
),
changes AS (
    SELECT *, cases - lag(cases, 1, 0) OVER day AS case_change, deaths - lag(deaths, 1, 0) OVER day AS death_change
    FROM steps
    WINDOW day AS (PARTITION BY country_code, date_reported ORDER BY version)
)
SELECT
    country_code,
    date_trunc('month', valid_from)::DATE AS month_start,
    count(*) AS updates,
    sum(case_change)::BIGINT AS net_cases,
    sum(death_change)::BIGINT AS net_deaths
FROM changes
WHERE valid_from IS NOT NULL
GROUP BY ALL
