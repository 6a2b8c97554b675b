SELECT
    f.date_reported,
    f.country_code,
    f.country_name,
    f.population,
    f.new_cases,
    f.new_deaths,
    f.weekly_cases_per_million,
    f.weekly_deaths_per_million,
    v.new_vaccine_doses_administered,
    v.cumulative_vaccine_doses_administered_per_hundred,
    g.* EXCLUDE (countryname, countrycode, jurisdiction, date),
    l.region,
    l.sub_region,
    t.* EXCLUDE (date)
FROM build_cases_deaths f
LEFT JOIN build_vaccinations v ON v.country_code = f.country_code AND v.date = f.date_reported
LEFT JOIN build_government_measures g ON g.countrycode = f.country_code AND g.date = f.date_reported
LEFT JOIN build_location_dim l ON l.alpha_3 = f.country_code
LEFT JOIN calendar_days t ON t.date = f.date_reported
