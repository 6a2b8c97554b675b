SELECT
    country_code,
    published_at::DATE AS published_on,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (withdrawn) AS withdrawals,
    min(date_reported) AS earliest_day,
    max(date_reported) AS latest_day
FROM case_updates
GROUP BY ALL
