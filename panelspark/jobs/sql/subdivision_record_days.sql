SELECT
    reporting_country,
    depth,
    (row_number() OVER (peers ORDER BY doses DESC, date, location_key))::INTEGER AS rank,
    location_key,
    date,
    doses,
    median(doses::DOUBLE) OVER peers AS median_doses
FROM subdivision_reports
WHERE reporting_country IS NOT NULL AND doses IS NOT NULL
WINDOW peers AS (PARTITION BY reporting_country, depth)
QUALIFY rank <= 10
