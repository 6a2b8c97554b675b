SELECT DISTINCT * FROM cases_deaths ANTI JOIN winning_updates USING (country_code, date_reported)
UNION ALL BY NAME
SELECT * EXCLUDE (published_at, withdrawn) FROM winning_updates WHERE NOT withdrawn
