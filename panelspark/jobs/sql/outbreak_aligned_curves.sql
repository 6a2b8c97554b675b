WITH starts AS (
    SELECT country_code, min(date_reported) AS day_zero FROM located_case_fact WHERE cumulative_cases >= 100 GROUP BY ALL
)
SELECT
    region,
    (date_reported - day_zero)::INTEGER AS outbreak_day,
    count(*) AS countries,
    min(weekly_cases_per_million) AS min_rate,
    median(weekly_cases_per_million) AS median_rate,
    max(weekly_cases_per_million) AS max_rate
FROM located_case_fact
JOIN starts USING (country_code)
WHERE date_reported >= day_zero AND weekly_cases_per_million IS NOT NULL
GROUP BY ALL
