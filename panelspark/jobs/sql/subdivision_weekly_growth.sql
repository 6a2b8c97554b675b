WITH weeks AS (
    SELECT
        *,
        CASE WHEN count(doses) OVER this_week >= 6 THEN (sum(doses) OVER this_week)::BIGINT END AS weekly_doses,
        CASE WHEN count(doses) OVER last_week >= 6 THEN (sum(doses) OVER last_week)::BIGINT END AS earlier
    FROM subdivision_reports
    WINDOW
        this_week AS (PARTITION BY location_key ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
        last_week AS (
            PARTITION BY location_key ORDER BY date RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
        )
)
SELECT
    location_key,
    date,
    reporting_country,
    depth,
    weekly_doses,
    round_even((weekly_doses / nullif(earlier, 0) - 1) * 1000, 0) / 1000 * 100 AS weekly_pct_growth,
    weekly_doses / nullif(sum(weekly_doses) OVER (PARTITION BY reporting_country, depth, date), 0) AS share_of_country
FROM weeks
