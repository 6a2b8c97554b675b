SELECT
    v.country_code,
    vaccination_measure,
    outcome,
    count(*) AS pairs,
    CASE WHEN count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM (
    UNPIVOT build_vaccinations ON COLUMNS('^(cumulative|weekly_persons).*_per_hundred')
    INTO NAME vaccination_measure VALUE x
) v
JOIN (UNPIVOT build_cases_deaths ON COLUMNS('^new_.*_per_million') INTO NAME outcome VALUE y) f
    ON f.country_code = v.country_code AND f.date_reported = v.date
GROUP BY ALL
