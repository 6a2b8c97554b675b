SELECT
    economy,
    min(country) AS country,
    any_value(value) FILTER (year = 2019 AND isfinite(value)) AS yr2019,
    any_value(value) FILTER (year = 2020 AND isfinite(value)) AS yr2020,
    any_value(value) FILTER (year = 2021 AND isfinite(value)) AS yr2021,
    any_value(value) FILTER (year = 2022 AND isfinite(value)) AS yr2022
FROM indicator_values
WHERE indicator = 'NY.GDP.MKTP.KD.ZG' AND year BETWEEN 2019 AND 2022
GROUP BY economy
