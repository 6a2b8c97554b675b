SELECT economy AS country, year, TRY_CAST(trunc(value) AS BIGINT) AS population
FROM population_data,
    (VALUES (2019, yr2019), (2020, yr2020), (2021, yr2021), (2022, yr2022), (2023, yr2022)) years(year, value)
