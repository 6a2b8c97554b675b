-- The update that counts for each country-day, withdrawals included.
SELECT *
FROM case_updates
QUALIFY row_number() OVER (PARTITION BY country_code, date_reported ORDER BY published_at DESC, update_id DESC) = 1
