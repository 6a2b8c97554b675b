SELECT
    download_id,
    texts[1]::DATE AS date_reported,
    texts[2] AS country,
    texts[3] AS country_code,
    texts[4] AS who_region,
    texts[5]::BIGINT AS new_cases,
    texts[6]::BIGINT AS cumulative_cases,
    texts[7]::BIGINT AS new_deaths,
    texts[8]::BIGINT AS cumulative_deaths
FROM case_file_lines
WHERE good
