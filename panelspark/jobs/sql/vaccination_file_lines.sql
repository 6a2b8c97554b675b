-- The good lines of the accepted vaccination files, for places of every depth.
SELECT
    download_id,
    fields[1]::DATE AS date,
    fields[2] AS location_key,
    fields[3]::BIGINT AS new_persons_vaccinated,
    fields[4]::BIGINT AS cumulative_persons_vaccinated,
    fields[5]::BIGINT AS new_persons_fully_vaccinated,
    fields[6]::BIGINT AS cumulative_persons_fully_vaccinated,
    fields[7]::BIGINT AS new_vaccine_doses_administered,
    fields[8]::BIGINT AS cumulative_vaccine_doses_administered,
    fields[9]::BIGINT AS new_doses_product_a
FROM download_lines
WHERE feed = 'vaccinations'
    AND header[:9] = [
        'date', 'location_key',
        'new_persons_vaccinated', 'cumulative_persons_vaccinated',
        'new_persons_fully_vaccinated', 'cumulative_persons_fully_vaccinated',
        'new_vaccine_doses_administered', 'cumulative_vaccine_doses_administered',
        'new_doses_product_a'
    ]
    AND len(fields) = len(header)
    AND fields[1] SIMILAR TO '\d{4}-\d\d-\d\d' AND year(TRY_CAST(fields[1] AS DATE)) > 0
    AND len(list_filter(fields[3:9], lambda text: text NOT SIMILAR TO '-?\d{1,18}(\.0)?')) = 0
