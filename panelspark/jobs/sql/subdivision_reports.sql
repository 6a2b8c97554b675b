-- The distinct vaccination rows of provinces and districts, with their depth and their usable daily doses.
SELECT DISTINCT
    *,
    (len(string_split(location_key, '_')) - 1)::INTEGER AS depth,
    CASE WHEN new_vaccine_doses_administered >= 0 THEN new_vaccine_doses_administered END AS doses
FROM vaccinations
WHERE contains(location_key, '_')
