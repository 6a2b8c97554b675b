WITH counts AS (
    SELECT 'cases_deaths' AS collection, count(*) AS documents, count(COLUMNS(*)) FROM cases_deaths
    UNION ALL BY NAME
    SELECT
        'vaccinations' AS collection,
        count(*) AS documents,
        count(COLUMNS('^date$|location_key|persons|administered|new_doses_product_a'))
    FROM vaccinations
    WHERE NOT contains(location_key, '_')
    UNION ALL BY NAME
    SELECT
        'government_measures' AS collection,
        count(*) AS documents,
        count(COLUMNS('country|jurisdiction|^date$')),
        count(nullif(isfinite(COLUMNS('index')), false))
    FROM government_measures
    UNION ALL BY NAME
    SELECT 'location' AS collection, count(*) AS documents, count(COLUMNS(*)) FROM locations
    UNION ALL BY NAME
    SELECT
        'population_data' AS collection,
        count(*) AS documents,
        count(COLUMNS('economy|country')),
        count(nullif(isfinite(COLUMNS('^yr')), false))
    FROM population_data
    UNION ALL BY NAME
    SELECT 'gdp_growth' AS collection, count(*) AS documents, count(COLUMNS(*)) FROM ingest_gdp_growth
)
SELECT collection, field, documents, documents - known AS null_values
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (collection, documents)) INTO NAME field VALUE known)
