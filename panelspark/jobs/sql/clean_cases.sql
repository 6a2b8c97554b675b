-- The distinct rows of the case feed, with null for negative daily counts.
SELECT DISTINCT * REPLACE (
    CASE WHEN new_cases >= 0 THEN new_cases END AS new_cases,
    CASE WHEN new_deaths >= 0 THEN new_deaths END AS new_deaths
)
FROM cases_deaths
