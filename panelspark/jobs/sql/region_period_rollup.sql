WITH by_country AS (
    SELECT
        geo_level,
        CASE WHEN geo_level <> 'world' THEN f.region END AS region,
        CASE WHEN geo_level = 'sub_region' THEN f.sub_region END AS sub_region,
        period_level,
        make_date(year(date_reported), (month(date_reported) - 1) // months * months + 1, 1) AS period_start,
        country_code,
        coalesce(sum(new_cases), 0) AS own_cases,
        coalesce(sum(new_deaths), 0) AS own_deaths,
        max(population) FILTER (population > 0) AS people
    FROM located_case_fact f,
        (VALUES ('world'), ('region'), ('sub_region')) places(geo_level),
        (VALUES ('year', 12), ('semester', 6), ('trimester', 3), ('month', 1)) periods(period_level, months)
    WHERE year(date_reported) BETWEEN 2019 AND 2023
    GROUP BY ALL
)
SELECT
    geo_level,
    region,
    sub_region,
    period_level,
    period_start,
    count(*) AS countries,
    sum(own_cases)::BIGINT AS cases,
    sum(own_deaths)::BIGINT AS deaths,
    sum(people)::BIGINT AS population,
    1000000 * sum(own_cases) FILTER (people > 0) / sum(people) AS cases_per_million,
    1000000 * sum(own_deaths) FILTER (people > 0) / sum(people) AS deaths_per_million
FROM by_country
GROUP BY ALL
