-- The case fact of the known countries, with their regions.
SELECT f.*, l.region, l.sub_region
FROM build_cases_deaths f
JOIN build_location_dim l ON l.alpha_3 = f.country_code
