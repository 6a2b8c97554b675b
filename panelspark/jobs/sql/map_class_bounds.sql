-- The classes of each mapped measure: a value belongs to the one with low <= value < high.
WITH schemes(measure, unit, edge_list) AS (
    VALUES
        ('new_cases_per_million', '', '0 10 50 100 200 500 1000 2000 5000'),
        ('cumulative_cases_per_million', '', '0 100 300 1000 3000 10000 30000 100000 300000 1000000'),
        ('weekly_pct_growth_cases', '%', '-200 -100 -50 -20 0 20 50 100 200'),
        ('cumulative_deaths_per_million', '', '0 10 1000 2000 3000 4000 5000'),
        ('new_deaths_per_million', '', '0 0.1 0.2 0.5 1 2 5 10 20 50'),
        ('weekly_pct_growth_deaths', '%', '-50 -25 -10 0 10 25 50 100'),
        ('new_vaccine_doses_administered_per_hundred', '', '0 0.1 0.2 0.3 0.4 0.5 0.6 0.7 0.8 0.9 1'),
        ('cumulative_vaccine_doses_administered_per_hundred', '', '0 50 100 150 200 250 300')
),
bounds AS (
    SELECT
        measure,
        unit,
        unnest(string_split('-inf ' || edge_list, ' ')) AS low_text,
        unnest(string_split(edge_list || ' inf', ' ')) AS high_text
    FROM schemes
)
SELECT
    measure,
    low_text::DOUBLE AS low,
    high_text::DOUBLE AS high,
    CASE
        WHEN low_text = '-inf' THEN '<' || high_text || unit
        WHEN high_text = 'inf' THEN low_text || unit || '+'
        ELSE low_text || unit || '-' || high_text || unit
    END AS category
FROM bounds
