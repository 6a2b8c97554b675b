WITH taken AS (
    SELECT v.*, l.alpha_3 AS country_code, l.name AS country_name
    FROM (SELECT DISTINCT * FROM vaccinations WHERE NOT contains(location_key, '_')) v
    LEFT JOIN locations l ON l.alpha_2 = v.location_key
),
grid AS (
    SELECT country_code, day::DATE AS date
    FROM (SELECT DISTINCT country_code FROM taken),
        (SELECT unnest(generate_series(DATE '2020-12-02', max(date), INTERVAL 1 DAY)) AS day FROM taken)
),
aligned AS (
    SELECT
        g.date,
        CASE WHEN new_persons_vaccinated >= 0 THEN new_persons_vaccinated END AS new_persons_vaccinated,
        cumulative_persons_vaccinated,
        CASE WHEN new_persons_fully_vaccinated >= 0 THEN new_persons_fully_vaccinated END
            AS new_persons_fully_vaccinated,
        cumulative_persons_fully_vaccinated,
        CASE WHEN new_vaccine_doses_administered >= 0 THEN new_vaccine_doses_administered END
            AS new_vaccine_doses_administered,
        cumulative_vaccine_doses_administered,
        country_name,
        g.country_code
    FROM grid g
    LEFT JOIN taken t ON t.country_code IS NOT DISTINCT FROM g.country_code AND t.date = g.date
),
summed AS (
    SELECT
        *,
        CASE WHEN country_code IS NOT NULL AND count(COLUMNS('^new_(.*)')) OVER week >= 6
            THEN (sum(COLUMNS('^new_(.*)')) OVER week)::BIGINT END AS "weekly_\1"
    FROM aligned
    WINDOW week AS (PARTITION BY country_code ORDER BY date ROWS 6 PRECEDING)
),
grown AS (
    SELECT
        s.*,
        round_even((COLUMNS('^weekly_(.*)') / nullif(lag(COLUMNS('^weekly_(.*)'), 7) OVER series, 0) - 1) * 1000, 0)
            / 1000 * 100 AS "weekly_pct_growth_\1",
        population,
        CASE WHEN population > 0 THEN population / 100 END AS hundreds
    FROM summed s
    LEFT JOIN build_population p ON p.country = s.country_code AND p.year = year(s.date)
    WINDOW series AS (PARTITION BY country_code ORDER BY date)
)
SELECT
    * EXCLUDE (hundreds),
    round_even(COLUMNS('^((new|weekly)_(persons|vaccine).*)') / hundreds * 1000, 0) / 1000 AS "\1_per_hundred",
    round_even(cumulative_vaccine_doses_administered / hundreds * 1000, 0) / 1000
        AS cumulative_vaccine_doses_administered_per_hundred
FROM grown
