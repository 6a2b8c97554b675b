WITH tightenings AS (
    SELECT g.countrycode, g.date, g.stringencyindex_average - previous.stringencyindex_average AS rise
    FROM build_government_measures g
    JOIN build_government_measures previous ON previous.countrycode = g.countrycode AND previous.date = g.date - 1
    WHERE rise >= 9.995
)
SELECT
    t.*,
    (count(new_cases) FILTER (date_reported < date))::INTEGER AS days_before,
    avg(new_cases) FILTER (date_reported < date) AS mean_before,
    (count(new_cases) FILTER (date_reported > date))::INTEGER AS days_after,
    avg(new_cases) FILTER (date_reported > date) AS mean_after
FROM tightenings t
LEFT JOIN locations l ON l.alpha_3 = t.countrycode
LEFT JOIN clean_cases c ON c.country_code = l.alpha_2 AND date_reported BETWEEN date - 28 AND date + 28
GROUP BY ALL
