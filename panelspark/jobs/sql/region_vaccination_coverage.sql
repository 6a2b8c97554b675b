SELECT
    l.region,
    v.date,
    count(*) AS countries,
    sum(report.cumulative_persons_fully_vaccinated)::BIGINT AS fully_vaccinated,
    sum(v.population)::BIGINT AS population,
    100 * sum(report.cumulative_persons_fully_vaccinated) / sum(v.population) AS per_hundred
FROM build_vaccinations v
ASOF JOIN (FROM build_vaccinations WHERE cumulative_persons_fully_vaccinated IS NOT NULL) report
    ON report.country_code = v.country_code AND report.date <= v.date
JOIN build_location_dim l ON l.alpha_3 = v.country_code
WHERE v.population > 0
GROUP BY ALL
