WITH years AS (
    SELECT
        country_code,
        year(date_reported)::INTEGER AS year,
        coalesce(sum(new_deaths), 0)::BIGINT AS deaths,
        1000000 * coalesce(sum(new_deaths), 0) / max(population) FILTER (population > 0) AS deaths_per_million
    FROM located_case_fact
    WHERE year(date_reported) BETWEEN 2019 AND 2022
    GROUP BY ALL
),
growth AS (
    SELECT DISTINCT * FROM indicator_values WHERE indicator = 'NY.GDP.MKTP.KD.ZG' AND isfinite(value)
)
SELECT
    y.*,
    (
        SELECT avg(economicsupportindex)
        FROM build_government_measures
        WHERE countrycode = y.country_code AND year(date) = y.year
    ) AS mean_economic_support,
    (SELECT value FROM growth g WHERE economy = y.country_code AND g.year = y.year) AS gdp_growth,
    (SELECT value FROM growth g WHERE economy = y.country_code AND g.year = 2019) AS gdp_growth_2019
FROM years y
