SELECT
    country_code,
    date_reported,
    weekly_cases,
    lag(weekly_cases, 7) OVER (PARTITION BY country_code ORDER BY date_reported) AS previous_weekly_cases
FROM calendar_weekly_growth
QUALIFY reported AND previous_weekly_cases >= 10 AND weekly_cases >= 2 * previous_weekly_cases
