WITH legend(category, ordinal, colour) AS (
    VALUES
        ('missing data', 0, '#D3D3D3'), ('0-0.1', 1, '#ffffff'), ('0.1-0.2', 2, '#ffeeee'), ('0.2-0.5', 3, '#ffcccc'),
        ('0.5-1', 4, '#ff9999'), ('1-2', 5, '#ff6666'), ('2-5', 6, '#ff3333'), ('5-10', 7, '#cc0000'),
        ('10-20', 8, '#990000'), ('20-50', 9, '#660000'), ('50+', 10, '#330000')
)
SELECT frame::DATE AS date_reported, legend.*, count(*) FILTER (f.category = legend.category) AS countries
FROM case_fact_frames f, legend
WHERE measure = 'new_deaths_per_million' AND country_code IS NOT NULL
GROUP BY ALL
