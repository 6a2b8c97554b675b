WITH summed AS (
    SELECT
        *,
        CASE WHEN country_code IS NOT NULL AND count(new_cases) OVER week >= 6
            THEN (sum(new_cases) OVER week)::BIGINT END AS weekly_cases,
        CASE WHEN country_code IS NOT NULL AND count(new_deaths) OVER week >= 6
            THEN (sum(new_deaths) OVER week)::BIGINT END AS weekly_deaths
    FROM clean_cases
    WINDOW week AS (PARTITION BY country_code ORDER BY date_reported ROWS 6 PRECEDING)
),
joined AS (
    SELECT
        s.* EXCLUDE (country, country_code),
        round_even((weekly_cases / nullif(lag(weekly_cases, 7) OVER series, 0) - 1) * 1000, 0) / 1000 * 100
            AS weekly_pct_growth_cases,
        round_even((weekly_deaths / nullif(lag(weekly_deaths, 7) OVER series, 0) - 1) * 1000, 0) / 1000 * 100
            AS weekly_pct_growth_deaths,
        l.alpha_3 AS country_code,
        l.name AS country_name,
        p.population,
        CASE WHEN p.population > 0 THEN p.population / 1000000 END AS millions
    FROM summed s
    LEFT JOIN locations l ON l.alpha_2 = s.country_code
    LEFT JOIN build_population p ON p.country = l.alpha_3 AND p.year = year(s.date_reported)
    WINDOW series AS (PARTITION BY s.country_code ORDER BY date_reported)
)
SELECT
    * EXCLUDE (millions),
    round_even(COLUMNS('^(new_(cases|deaths))$') / millions * 1000, 0) / 1000 AS "\1_per_million",
    round_even(COLUMNS('^(cumulative_(cases|deaths))$') / millions * 1000, 0) / 1000 AS "\1_per_million",
    round_even(COLUMNS('^(weekly_(cases|deaths))$') / millions * 1000, 0) / 1000 AS "\1_per_million"
FROM joined
