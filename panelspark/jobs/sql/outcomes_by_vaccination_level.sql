WITH reports AS (
    SELECT country_code, date, cumulative_vaccine_doses_administered_per_hundred AS doses
    FROM build_vaccinations
    WHERE doses IS NOT NULL
)
SELECT
    region,
    coalesce(category, 'missing data') AS level,
    count(*) AS country_days,
    count(DISTINCT f.country_code) AS countries,
    coalesce(sum(new_cases), 0)::BIGINT AS cases,
    coalesce(sum(new_deaths), 0)::BIGINT AS deaths,
    100 * coalesce(sum(new_deaths), 0) / nullif(sum(new_cases), 0) AS deaths_per_hundred_cases
FROM located_case_fact f
ASOF LEFT JOIN reports r ON r.country_code = f.country_code AND r.date <= f.date_reported
LEFT JOIN map_class_bounds
    ON measure = 'cumulative_vaccine_doses_administered_per_hundred' AND doses >= low AND doses < high
GROUP BY ALL
