SELECT
    country_code,
    date_reported,
    CASE WHEN count(new_cases) OVER week >= 6 THEN avg(new_cases) OVER week END AS mean_cases,
    CASE WHEN count(new_deaths) OVER week >= 6 THEN avg(new_deaths) OVER week END AS mean_deaths
FROM clean_cases
WHERE country_code IS NOT NULL
WINDOW week AS (PARTITION BY country_code ORDER BY date_reported ROWS 6 PRECEDING)
