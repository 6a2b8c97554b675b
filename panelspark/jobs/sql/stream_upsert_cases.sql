SELECT country_code, date_reported, update_id, published_at, new_cases, cumulative_cases, new_deaths, cumulative_deaths
FROM winning_updates
WHERE NOT withdrawn
