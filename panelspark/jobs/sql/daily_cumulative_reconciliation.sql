WITH counts AS (
    SELECT country_code, 'cases' AS measure, date_reported, new_cases AS daily, cumulative_cases AS total FROM cases_deaths
    UNION
    SELECT country_code, 'deaths', date_reported, new_deaths, cumulative_deaths FROM cases_deaths
),
compared AS (
    SELECT today.*, abs(today.total - yesterday.total - today.daily) AS discrepancy
    FROM counts today
    LEFT JOIN counts yesterday
        ON yesterday.country_code = today.country_code
        AND yesterday.measure = today.measure
        AND yesterday.date_reported = today.date_reported - 1
)
SELECT
    country_code,
    measure,
    count(discrepancy) AS compared_days,
    count(*) FILTER (discrepancy > 0) AS mismatched_days,
    max(discrepancy) AS max_discrepancy,
    min(date_reported) FILTER (discrepancy > 0) AS first_mismatch
FROM compared
WHERE country_code IS NOT NULL
GROUP BY ALL
