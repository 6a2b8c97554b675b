WITH maps AS (
    SELECT 'cases_map' AS chart, * FROM map_frames_cases WHERE measure = 'new_cases_per_million'
    UNION ALL
    SELECT 'deaths_map', * FROM map_frames_deaths WHERE measure = 'cumulative_deaths_per_million'
    UNION ALL
    SELECT 'vaccinations_map', * FROM map_frames_vaccinations WHERE measure LIKE 'cumulative%'
)
SELECT chart, measure, frame::DATE AS date, country_code, value, category, is_padding FROM maps
UNION ALL
SELECT 'line', 'weekly_pct_growth_deaths', date_reported, country_code, weekly_pct_growth_deaths, NULL, false
FROM build_cases_deaths
WHERE country_name IN ('Arvandia', 'Belquoré', 'Cindrath', 'Dovrenmark', 'Nauvexia')
UNION ALL
SELECT 'impact', measure, date, country_code, value, NULL, false
FROM vaccination_impact_panel UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('_per_')))
