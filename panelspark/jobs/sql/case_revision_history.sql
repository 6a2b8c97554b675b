WITH versions AS (
    SELECT *, false AS withdrawn FROM cases_deaths WHERE country_code IS NOT NULL
    UNION BY NAME
    SELECT * FROM case_updates
)
SELECT
    country_code,
    date_reported,
    (row_number() OVER in_order)::INTEGER AS version,
    update_id,
    published_at AS valid_from,
    lead(published_at) OVER in_order AS valid_to,
    withdrawn,
    new_cases,
    new_deaths
FROM versions
WINDOW in_order AS (PARTITION BY country_code, date_reported ORDER BY published_at NULLS FIRST, update_id)
