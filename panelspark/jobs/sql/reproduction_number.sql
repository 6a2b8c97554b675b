WITH weights AS (
    SELECT back::INTEGER AS back, back ** 3 * exp(-back / 1.25) / sum(back ** 3 * exp(-back / 1.25)) OVER () AS weight
    FROM generate_series(1, 14) days(back)
),
counts AS (
    SELECT
        country_code,
        date_reported,
        spread_cases AS n,
        n >= 12 AND n > 5 * ((sum(n) OVER around - n) / nullif(count(n) OVER around - 1, 0)) AS is_spike
    FROM spread_case_backlogs
    WINDOW around AS (
        PARTITION BY country_code ORDER BY date_reported
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING
    )
),
pressures AS (
    SELECT today.country_code, today.date_reported, today.n AS usable, sum(weight * earlier.n) / sum(weight) AS pressure
    FROM (SELECT *, date_reported - back AS earlier_date FROM counts, weights) today
    JOIN counts earlier ON earlier.country_code = today.country_code AND earlier.date_reported = earlier_date
    WHERE today.n IS NOT NULL AND earlier.n IS NOT NULL
    GROUP BY ALL
    HAVING sum(weight) >= 0.75
),
weeks AS (
    SELECT
        country_code,
        date_reported,
        CASE WHEN count(usable) OVER week >= 6 THEN (sum(usable) OVER week)::BIGINT END AS weekly_cases,
        sum(pressure) OVER week AS weekly_pressure,
        coalesce(bool_or(is_spike) OVER fortnight, false) AS has_spike
    FROM counts
    LEFT JOIN pressures USING (country_code, date_reported)
    WINDOW week AS (PARTITION BY country_code ORDER BY date_reported RANGE INTERVAL 6 DAY PRECEDING),
        fortnight AS (PARTITION BY country_code ORDER BY date_reported RANGE INTERVAL 13 DAY PRECEDING)
),
judged AS (
    SELECT
        *,
        1 / (9 * (weekly_cases + 1)) AS variance,
        CASE
            WHEN weekly_cases IS NULL THEN 'too few reports'
            WHEN weekly_cases < 12 OR round(weekly_pressure) < 12 THEN 'too few cases'
        END AS reason
    FROM weeks
)
SELECT
    country_code,
    date_reported,
    weekly_cases,
    CASE WHEN reason IS NULL THEN (weekly_cases + 1) / (weekly_pressure + 0.2) END AS reproduction_number,
    reproduction_number * (1 - variance - 1.959964 * sqrt(variance)) ** 3 AS low,
    reproduction_number * (1 - variance + 1.959964 * sqrt(variance)) ** 3 AS high,
    reason,
    has_spike
FROM judged
