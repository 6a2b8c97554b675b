SELECT * FROM build_cases_deaths WHERE year(date_reported) <> 2021
UNION ALL
SELECT * FROM incremental_fact_refresh WHERE year(date_reported) = 2021
