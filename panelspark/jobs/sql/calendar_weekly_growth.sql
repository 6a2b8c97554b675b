WITH grid AS (
    SELECT
        country_code,
        unnest(generate_series(min(c.date_reported), max(c.date_reported), INTERVAL 1 DAY))::DATE AS date_reported
    FROM cases_deaths c
    WHERE country_code IS NOT NULL
    GROUP BY country_code
),
summed AS (
    SELECT
        g.*,
        c.date_reported IS NOT NULL AS reported,
        CASE WHEN count(new_cases) OVER week >= 6 THEN (sum(new_cases) OVER week)::BIGINT END AS weekly_cases,
        CASE WHEN count(new_deaths) OVER week >= 6 THEN (sum(new_deaths) OVER week)::BIGINT END AS weekly_deaths
    FROM grid g
    LEFT JOIN clean_cases c USING (country_code, date_reported)
    WINDOW week AS (PARTITION BY g.country_code ORDER BY g.date_reported ROWS 6 PRECEDING)
)
SELECT
    *,
    round_even((COLUMNS('^weekly_(.*)') / nullif(lag(COLUMNS('^weekly_(.*)'), 7) OVER series, 0) - 1) * 1000, 0)
        / 1000 * 100 AS "weekly_pct_growth_\1"
FROM summed
WINDOW series AS (PARTITION BY country_code ORDER BY date_reported)
