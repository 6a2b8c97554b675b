WITH reached AS (
    SELECT
        country_code,
        milestone,
        min(date) FILTER (cumulative_vaccine_doses_administered > 0) AS campaign_start,
        min(date) FILTER (cumulative_vaccine_doses_administered_per_hundred >= milestone) AS reached_on
    FROM build_vaccinations, unnest([50, 100, 150, 200, 250, 300]) milestones(milestone)
    WHERE country_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, (reached_on - campaign_start)::INTEGER AS days_needed FROM reached WHERE campaign_start IS NOT NULL
