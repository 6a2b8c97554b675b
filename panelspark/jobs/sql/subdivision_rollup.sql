WITH reports AS (
    SELECT DISTINCT location_key, date, cumulative_vaccine_doses_administered AS doses
    FROM vaccinations
    WHERE doses IS NOT NULL
),
sums AS (
    SELECT
        regexp_replace(location_key, '_[^_]*$', '') AS parent_key,
        date,
        count(*) AS children,
        sum(doses)::BIGINT AS child_doses
    FROM reports
    WHERE contains(location_key, '_')
    GROUP BY ALL
)
SELECT s.*, parent.doses AS parent_doses, parent.doses - child_doses AS difference
FROM sums s
LEFT JOIN reports parent ON parent.location_key = s.parent_key AND parent.date = s.date
