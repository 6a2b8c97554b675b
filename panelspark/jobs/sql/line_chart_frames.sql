WITH points AS (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY date_reported) AS number
    FROM build_cases_deaths
    WHERE country_code IN ('USA', 'FRA', 'ITA', 'DEU', 'GBR', 'RUS', 'BRA', 'IND')
)
SELECT
    frame,
    country_code,
    count(*) AS points,
    max(date_reported) AS last_date,
    arg_max_null(new_cases_per_million, date_reported) AS last_value,
    max(new_cases_per_million) AS max_value
FROM points
JOIN (SELECT number::INTEGER AS frame FROM points WHERE country_code = 'USA') ON number <= frame
GROUP BY ALL
