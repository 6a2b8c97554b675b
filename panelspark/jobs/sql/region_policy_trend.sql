SELECT
    region,
    date_trunc('month', date)::DATE AS month_start,
    index_name,
    count(DISTINCT countrycode) AS countries,
    sum(value * population) / sum(population) AS weighted_mean
FROM (UNPIVOT build_government_measures ON COLUMNS('index') INTO NAME index_name VALUE value) g
JOIN build_location_dim l ON l.alpha_3 = g.countrycode
JOIN build_population p ON p.country = g.countrycode AND p.year = year(g.date) AND p.population > 0
GROUP BY ALL
