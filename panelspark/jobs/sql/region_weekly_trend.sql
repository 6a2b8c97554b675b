WITH weeks AS (
    SELECT
        who_region,
        date_trunc('week', date_reported)::DATE AS week_start,
        coalesce(sum(new_cases), 0)::BIGINT AS cases,
        coalesce(sum(new_deaths), 0)::BIGINT AS deaths
    FROM clean_cases
    GROUP BY ALL
)
SELECT
    w.*,
    100 * (w.cases - e.cases)::DOUBLE / nullif(e.cases, 0) AS pct_change_cases,
    100 * (w.deaths - e.deaths)::DOUBLE / nullif(e.deaths, 0) AS pct_change_deaths,
    w.cases / nullif(sum(w.cases) OVER (PARTITION BY w.week_start), 0) AS share_of_cases
FROM weeks w
LEFT JOIN weeks e ON e.who_region IS NOT DISTINCT FROM w.who_region AND e.week_start = w.week_start - 7
