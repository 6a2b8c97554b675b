-- The colours of each map's classes, from the lowest to the highest.
WITH palettes(measure, colours) AS (
    VALUES
        ('new_cases_per_million',
            '#ffcccc #ff9999 #ff6666 #ff3333 #cc0000 #990000 #660000 #440000 #220000'),
        ('cumulative_cases_per_million',
            '#ffffff #ffeeee #ffcccc #ff9999 #ff6666 #ff3333 #cc0000 #990000 #660000 #330000'),
        ('weekly_pct_growth_cases',
            '#1a5276 #336e9d #6699cc #c0d9e7 #ffcccc #ff6666 #ff3333 #990000 #660000'),
        ('cumulative_deaths_per_million',
            '#ffffff #ffcccc #ff6666 #ff0000 #cc0000 #990000 #660000'),
        ('new_deaths_per_million',
            '#ffffff #ffeeee #ffcccc #ff9999 #ff6666 #ff3333 #cc0000 #990000 #660000 #330000'),
        ('weekly_pct_growth_deaths',
            '#1a5276 #336e9d #6699cc #c0d9e7 #ffcccc #ff6666 #ff3333 #990000'),
        ('new_vaccine_doses_administered_per_hundred',
            '#eaffea #c7f2c7 #a4d9a4 #81c181 #5ea75e #3b8c3b #187218 #006600 #005500 #004400 #003300'),
        ('cumulative_vaccine_doses_administered_per_hundred',
            '#f0fff0 #cae8ca #a3d0a3 #7cb87c #559f55 #2e872e #007000')
),
classes AS (
    SELECT
        measure,
        category,
        ordinal,
        string_split(colours, ' ')[greatest(ordinal - 1, 1)] AS colour
    FROM (SELECT *, (row_number() OVER (PARTITION BY measure ORDER BY low))::INTEGER AS ordinal FROM map_class_bounds)
    JOIN palettes USING (measure)
    UNION ALL
    SELECT measure, 'missing data', 0, '#D3D3D3' FROM palettes
),
drawn AS (
    SELECT measure, category, country_code FROM case_fact_frames
    UNION ALL
    SELECT measure, category, country_code FROM map_frames_vaccinations
)
SELECT measure, category, ordinal, colour, count(country_code) AS country_days
FROM classes
LEFT JOIN drawn USING (measure, category)
GROUP BY ALL
