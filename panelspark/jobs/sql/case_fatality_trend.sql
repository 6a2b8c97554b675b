SELECT
    d.country_code,
    date_trunc('quarter', d.date_reported)::DATE AS quarter_start,
    count(*) AS paired_days,
    sum(d.new_deaths)::BIGINT AS deaths,
    sum(c.new_cases)::BIGINT AS lagged_cases,
    100 * sum(d.new_deaths) / nullif(sum(c.new_cases), 0) AS deaths_per_hundred_cases
FROM clean_cases d
JOIN clean_cases c ON c.country_code = d.country_code AND c.date_reported = d.date_reported - 14
WHERE d.new_deaths IS NOT NULL AND c.new_cases IS NOT NULL
GROUP BY ALL
