WITH known AS (
    SELECT country_code, date, cumulative_vaccine_doses_administered_per_hundred AS value
    FROM build_vaccinations
    WHERE value IS NOT NULL
),
filled AS (
    SELECT
        v.date,
        v.country_code,
        new_vaccine_doses_administered_per_hundred,
        coalesce(a.value + (b.value - a.value) / (b.date - a.date) * (v.date - a.date), a.value)
            AS cumulative_vaccine_doses_administered_per_hundred
    FROM build_vaccinations v
    ASOF LEFT JOIN known a ON a.country_code = v.country_code AND a.date <= v.date
    ASOF LEFT JOIN known b ON b.country_code = v.country_code AND b.date > v.date
),
classed AS (
    SELECT v.measure, date::VARCHAR AS frame, country_code, value, coalesce(category, 'missing data') AS category
    FROM filled UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('per_hundred'))) v
    LEFT JOIN map_class_bounds c ON c.measure = v.measure AND value >= low AND value < high
)
SELECT *, false AS is_padding FROM classed
UNION ALL
SELECT measure, frame, NULL, NULL, category, true
FROM (SELECT DISTINCT frame FROM classed), (SELECT DISTINCT measure, category FROM classed)
