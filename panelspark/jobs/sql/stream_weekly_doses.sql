WITH weeks AS (
    SELECT
        alpha_3 AS country_code,
        date_trunc('week', date)::DATE AS week_start,
        count(*)::INTEGER AS days,
        sum(new_vaccine_doses_administered)::BIGINT AS doses
    FROM (SELECT DISTINCT * FROM vaccinations)
    JOIN locations ON alpha_2 = location_key
    WHERE NOT contains(location_key, '_') AND new_vaccine_doses_administered >= 0
    GROUP BY ALL
)
SELECT w.*, 100 * doses::DOUBLE / population AS doses_per_hundred
FROM weeks w
LEFT JOIN build_population p ON p.country = w.country_code AND p.year = year(week_start) AND p.population > 0
