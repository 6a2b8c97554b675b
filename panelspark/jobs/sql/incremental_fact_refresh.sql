WITH cases_deaths AS (SELECT * EXCLUDE (update_id) FROM merge_case_updates)
SELECT * FROM ${build_cases_deaths}
