WITH kept AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY country_code ORDER BY date_reported)
            - row_number() OVER (PARTITION BY country_code, weekly_cases_per_million >= 700 ORDER BY date_reported)
            AS island
    FROM located_case_fact
    WHERE weekly_cases_per_million IS NOT NULL
)
SELECT
    country_code,
    (row_number() OVER (PARTITION BY country_code ORDER BY island))::INTEGER AS wave_number,
    min(date_reported) AS start_date,
    max(date_reported) AS end_date,
    first(date_reported ORDER BY weekly_cases_per_million DESC, date_reported) AS peak_date,
    max(weekly_cases_per_million) AS peak_rate,
    coalesce(sum(new_cases), 0)::BIGINT AS cases,
    coalesce(sum(new_deaths), 0)::BIGINT AS deaths
FROM kept
WHERE weekly_cases_per_million >= 700
GROUP BY country_code, island
HAVING count(*) >= 14
