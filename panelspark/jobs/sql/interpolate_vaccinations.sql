WITH known AS (
    SELECT DISTINCT location_key, date, measure, value::DOUBLE AS value
    FROM (UNPIVOT vaccinations ON COLUMNS('^cumulative_(persons|vaccine)') INTO NAME measure VALUE value)
    WHERE date BETWEEN DATE '2020-12-02' AND DATE '2022-09-16'
),
wanted AS (
    SELECT
        *,
        unnest([
            'cumulative_persons_vaccinated',
            'cumulative_persons_fully_vaccinated',
            'cumulative_vaccine_doses_administered'
        ]) AS measure
    FROM campaign_grid
),
filled AS (
    SELECT w.*, coalesce(a.value + (b.value - a.value) / (b.date - a.date) * (w.date - a.date), a.value) AS value
    FROM wanted w
    ASOF LEFT JOIN known a ON a.location_key = w.location_key AND a.measure = w.measure AND a.date <= w.date
    ASOF LEFT JOIN known b ON b.location_key = w.location_key AND b.measure = w.measure AND b.date > w.date
)
SELECT
    f.location_key,
    f.date,
    count(v.date) > 0 AS reported,
    max(value) FILTER (measure = 'cumulative_persons_vaccinated') AS cumulative_persons_vaccinated,
    max(value) FILTER (measure = 'cumulative_persons_fully_vaccinated') AS cumulative_persons_fully_vaccinated,
    max(value) FILTER (measure = 'cumulative_vaccine_doses_administered') AS cumulative_vaccine_doses_administered
FROM filled f
LEFT JOIN vaccinations v USING (location_key, date)
GROUP BY f.location_key, f.date
