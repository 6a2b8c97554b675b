WITH known AS (
    SELECT 'cases_deaths' AS feed, country_code AS code, measure, date_reported AS date, value
    FROM (UNPIVOT cases_deaths ON COLUMNS('^cumulative') INTO NAME measure VALUE value)
    UNION
    SELECT 'vaccinations', location_key, measure, date, value
    FROM (UNPIVOT vaccinations ON COLUMNS('^cumulative_(persons|vaccine)') INTO NAME measure VALUE value)
)
SELECT *, lag(date) OVER series AS previous_date, lag(value) OVER series AS previous_value
FROM known
WHERE code IS NOT NULL
WINDOW series AS (PARTITION BY feed, code, measure ORDER BY date)
QUALIFY value < previous_value
