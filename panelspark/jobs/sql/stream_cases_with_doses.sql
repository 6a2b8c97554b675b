SELECT
    coalesce(c.country_code, v.location_key) AS country_code,
    coalesce(c.date_reported, v.date) AS date,
    c.date_reported IS NOT NULL AS has_cases,
    v.date IS NOT NULL AS has_vaccinations,
    new_cases,
    new_deaths,
    cumulative_vaccine_doses_administered
FROM (FROM clean_cases WHERE NOT contains(country_code, '_')) c
FULL JOIN (SELECT DISTINCT * FROM vaccinations WHERE NOT contains(location_key, '_')) v
    ON v.location_key = c.country_code AND v.date = c.date_reported
