SELECT DISTINCT
    countryname,
    countrycode,
    jurisdiction,
    try_strptime(g.date, '%Y%m%d')::DATE AS date,
    CASE WHEN isfinite(COLUMNS('index')) THEN COLUMNS('index') END
FROM government_measures g
WHERE g.date SIMILAR TO '[0-9]{8}' AND year(try_strptime(g.date, '%Y%m%d')) > 0
