WITH days AS (
    SELECT country_code, date_reported AS date, new_cases, new_deaths FROM build_cases_deaths
    UNION ALL BY NAME
    SELECT country_code, date, new_vaccine_doses_administered FROM build_vaccinations
    UNION ALL BY NAME
    SELECT countrycode AS country_code, date, stringencyindex_average FROM build_government_measures
)
SELECT
    region,
    year(date)::INTEGER AS year,
    count(DISTINCT alpha_3) AS countries,
    sum(new_cases)::BIGINT AS cases,
    sum(new_deaths)::BIGINT AS deaths,
    sum(new_vaccine_doses_administered)::BIGINT AS doses,
    avg(stringencyindex_average) AS mean_stringency
FROM days
JOIN build_location_dim l ON l.alpha_3 = days.country_code
GROUP BY ALL
