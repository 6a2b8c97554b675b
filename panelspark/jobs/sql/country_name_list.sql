SELECT name AS country_name, row_number() OVER (ORDER BY name) AS position
FROM locations
WHERE alpha_2 IN (SELECT country_code FROM cases_deaths)
GROUP BY name
