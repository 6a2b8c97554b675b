SELECT l.alpha_3 AS country_code, l.name AS country_name, c.*, d.*, v.*, g.*
FROM locations l,
    (
        SELECT arg_max(cumulative_cases, date_reported), max(date_reported)
        FROM cases_deaths feed
        WHERE feed.country_code = l.alpha_2 AND cumulative_cases IS NOT NULL
    ) c(cumulative_cases, cases_date),
    (
        SELECT arg_max(cumulative_deaths, date_reported), max(date_reported)
        FROM cases_deaths feed
        WHERE feed.country_code = l.alpha_2 AND cumulative_deaths IS NOT NULL
    ) d(cumulative_deaths, deaths_date),
    (
        SELECT arg_max(cumulative_vaccine_doses_administered, date), max(date)
        FROM vaccinations
        WHERE location_key = l.alpha_2 AND cumulative_vaccine_doses_administered IS NOT NULL
    ) v(cumulative_doses, doses_date),
    (
        SELECT arg_max(stringencyindex_average, date), max(date)
        FROM build_government_measures
        WHERE countrycode = l.alpha_3 AND stringencyindex_average IS NOT NULL
    ) g(stringency, stringency_date)
