-- Every place of the vaccination feed on every day of the campaign.
SELECT location_key, day::DATE AS date
FROM (SELECT DISTINCT location_key FROM vaccinations WHERE location_key IS NOT NULL),
    generate_series(DATE '2020-12-02', DATE '2022-09-16', INTERVAL 1 DAY) days(day)
