WITH RECURSIVE kept AS (
    SELECT c.*, l.sub_region
    FROM monthly_case_curves c
    JOIN locations l ON l.alpha_2 = c.country_code AND l.sub_region <> ''
),
links AS (
    SELECT a.country_code AS code, b.country_code AS other
    FROM kept a
    JOIN kept b USING (sub_region, month)
    GROUP BY ALL
    HAVING nullif(corr(a.cases, b.cases), 'NaN') >= 0.9 - 1e-12
),
reachable(country_code, sub_region, reached) AS (
    SELECT country_code, sub_region, country_code FROM kept
    UNION
    SELECT country_code, sub_region, other FROM reachable JOIN links ON code = reached
)
SELECT country_code, sub_region, min(reached) AS group_code, count(*) AS group_size
FROM reachable
GROUP BY ALL
