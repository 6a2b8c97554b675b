SELECT
    country_code,
    outcome,
    lag_days,
    count(*) AS pairs,
    CASE WHEN count(*) >= 30 AND count(DISTINCT stringencyindex_average) > 1 AND count(DISTINCT growth) > 1
        THEN corr(stringencyindex_average, growth) END AS correlation
FROM (SELECT *, unnest([0, 7, 14, 21, 28, 35, 42, 49, 56]) AS lag_days FROM build_government_measures) g
JOIN (UNPIVOT build_cases_deaths ON COLUMNS('pct_growth') INTO NAME outcome VALUE growth) f
    ON f.country_code = g.countrycode AND f.date_reported = g.date + lag_days
WHERE stringencyindex_average IS NOT NULL
GROUP BY ALL
