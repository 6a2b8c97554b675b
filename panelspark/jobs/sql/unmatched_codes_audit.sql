WITH taken(feed, code, year, alpha_3) AS (
    SELECT 'cases_deaths', c.country_code, year(date_reported), alpha_3
    FROM clean_cases c
    LEFT JOIN locations ON alpha_2 = c.country_code
    UNION ALL
    SELECT 'vaccinations', location_key, year(date), alpha_3
    FROM (SELECT DISTINCT * FROM vaccinations WHERE contains(location_key, '_') IS NOT TRUE)
    LEFT JOIN locations ON alpha_2 = location_key
    UNION ALL
    SELECT 'government_measures', countrycode, year(date), alpha_3
    FROM build_government_measures
    LEFT JOIN locations ON alpha_3 = countrycode
)
SELECT
    feed,
    code,
    t.year::INTEGER AS year,
    CASE WHEN code IS NULL THEN 'no_code' WHEN alpha_3 IS NULL THEN 'no_location' ELSE 'no_population' END AS problem,
    count(*) AS row_count
FROM taken t
ANTI JOIN build_population p ON p.country = t.alpha_3 AND p.year = t.year AND p.population > 0
GROUP BY ALL
