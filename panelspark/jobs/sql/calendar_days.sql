-- The time dimension.
SELECT
    day::DATE AS date,
    week(day)::INTEGER AS week,
    month(day)::INTEGER AS month,
    quarter(day)::INTEGER AS trimester,
    CASE WHEN month(day) <= 6 THEN 2 ELSE 1 END AS semester,
    year(day)::INTEGER AS year
FROM generate_series(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY) days(day)
