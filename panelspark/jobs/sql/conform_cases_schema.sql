SELECT
    date_reported,
    country_name AS country,
    country_code,
    who_region,
    COLUMNS('^(new|cumulative|weekly)_(cases|deaths)$')::INTEGER,
    COLUMNS('pct_growth'),
    population::INTEGER AS population,
    COLUMNS('per_million')
FROM build_cases_deaths
WHERE country_code IS NOT NULL
    AND coalesce(COLUMNS('^((new|cumulative|weekly)_(cases|deaths)|population)$'), 0) BETWEEN -2147483648 AND 2147483647
    AND coalesce(length(COLUMNS('^(country_name|country_code|who_region)$')), 0) <= 255
