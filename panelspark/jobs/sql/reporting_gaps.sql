WITH uncovered AS (
    SELECT *, date - (row_number() OVER (PARTITION BY location_key ORDER BY date))::INTEGER AS island
    FROM campaign_grid
    ANTI JOIN (FROM vaccinations WHERE cumulative_vaccine_doses_administered IS NOT NULL) USING (location_key, date)
)
SELECT
    location_key,
    min(date) AS gap_start,
    max(date) AS gap_end,
    count(*)::INTEGER AS days,
    CASE
        WHEN count(*) = 654 THEN 'whole'
        WHEN min(date) = DATE '2020-12-02' THEN 'leading'
        WHEN max(date) = DATE '2022-09-16' THEN 'trailing'
        ELSE 'inner'
    END AS kind
FROM uncovered
GROUP BY location_key, island
