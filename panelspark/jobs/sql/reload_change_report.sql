SELECT
    country_code,
    date_reported,
    CASE
        WHEN earlier.date_reported IS NULL THEN 'added'
        WHEN later.date_reported IS NULL THEN 'removed'
        ELSE 'restated'
    END AS change,
    earlier.new_cases AS before_new_cases,
    earlier.cumulative_cases AS before_cumulative_cases,
    earlier.new_deaths AS before_new_deaths,
    earlier.cumulative_deaths AS before_cumulative_deaths,
    later.new_cases AS after_new_cases,
    later.cumulative_cases AS after_cumulative_cases,
    later.new_deaths AS after_new_deaths,
    later.cumulative_deaths AS after_cumulative_deaths
FROM (SELECT DISTINCT * FROM cases_deaths) earlier
FULL JOIN merge_case_updates later USING (country_code, date_reported)
WHERE country_code IS NOT NULL
    AND (
        change <> 'restated'
        OR [before_new_cases, before_cumulative_cases, before_new_deaths, before_cumulative_deaths]
            IS DISTINCT FROM [after_new_cases, after_cumulative_cases, after_new_deaths, after_cumulative_deaths]
    )
