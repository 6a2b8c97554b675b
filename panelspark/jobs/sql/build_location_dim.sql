SELECT
    name AS country,
    alpha_2,
    alpha_3,
    CASE WHEN country_code SIMILAR TO '[0-9]{1,9}' THEN country_code::INTEGER END AS country_code,
    nullif(iso_3166_2, '') AS iso_3166_2,
    nullif(region, '') AS region,
    nullif(sub_region, '') AS sub_region,
    nullif(intermediate_region, '') AS intermediate_region,
    CASE WHEN region_code SIMILAR TO '[0-9]{1,9}' THEN region_code::INTEGER END AS region_code,
    CASE WHEN sub_region_code SIMILAR TO '[0-9]{1,9}' THEN sub_region_code::INTEGER END AS sub_region_code,
    CASE WHEN intermediate_region_code SIMILAR TO '[0-9]{1,9}' THEN intermediate_region_code::INTEGER END
        AS intermediate_region_code
FROM locations
