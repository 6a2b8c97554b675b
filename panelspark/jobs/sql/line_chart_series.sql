SELECT
    country_code,
    date_reported,
    new_cases_per_million AS value,
    (SELECT min(date_reported) FROM build_cases_deaths) AS x_min,
    (SELECT max(date_reported) FROM build_cases_deaths) AS x_max,
    max(new_cases_per_million) OVER () AS y_max
FROM build_cases_deaths
WHERE country_name IN ('Arvandia', 'Belquoré', 'Cindrath', 'Dovrenmark', 'Nauvexia')
