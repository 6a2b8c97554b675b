WITH finals AS (
    SELECT location_key, arg_max(cumulative_persons_vaccinated, date) AS final_persons
    FROM subdivision_reports
    WHERE cumulative_persons_vaccinated IS NOT NULL
    GROUP BY ALL
),
halfway AS (
    SELECT location_key, split_part(location_key, '_', 1) AS country_key, depth, final_persons, min(date) AS halfway_on
    FROM subdivision_reports
    JOIN finals USING (location_key)
    WHERE final_persons > 0 AND 2 * cumulative_persons_vaccinated::HUGEINT >= final_persons
    GROUP BY ALL
)
SELECT *, (halfway_on - quantile_disc(halfway_on, 0.5) OVER (PARTITION BY country_key, depth))::INTEGER AS lag_days
FROM halfway
