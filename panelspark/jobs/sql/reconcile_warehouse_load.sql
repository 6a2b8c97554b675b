WITH received AS (
    SELECT
        'cases_deaths' AS feed,
        new_cases AS amount,
        CASE WHEN row_number() OVER (PARTITION BY country_code, date_reported) > 1 THEN 'repeated' END AS fault
    FROM cases_deaths
    UNION ALL
    SELECT
        'vaccinations',
        new_vaccine_doses_administered,
        CASE
            WHEN row_number() OVER (PARTITION BY location_key, date) > 1 THEN 'repeated'
            WHEN location_key IS NULL OR contains(location_key, '_') THEN 'not_country'
            WHEN date < DATE '2020-12-02' THEN 'too_early'
        END
    FROM vaccinations
    UNION ALL
    SELECT
        'government_measures',
        NULL,
        CASE
            WHEN row_number() OVER (PARTITION BY countrycode, date) > 1 THEN 'repeated'
            WHEN date NOT IN (SELECT strftime(g.date, '%Y%m%d') FROM build_government_measures g) THEN 'bad_date'
        END
    FROM government_measures
),
entries AS (
    SELECT feed, 'received' AS item, amount FROM received
    UNION ALL
    SELECT feed, coalesce(fault, CASE WHEN amount < 0 THEN 'negative' ELSE 'kept' END), amount FROM received
    UNION ALL
    SELECT 'vaccinations', 'added', NULL
    FROM build_vaccinations b
    ANTI JOIN (
        SELECT alpha_3, date FROM vaccinations LEFT JOIN locations ON alpha_2 = location_key
        WHERE NOT contains(location_key, '_')
    ) r ON r.alpha_3 IS NOT DISTINCT FROM b.country_code AND r.date = b.date
    UNION ALL
    SELECT 'cases_deaths', 'loaded', new_cases FROM build_cases_deaths
    UNION ALL
    SELECT 'vaccinations', 'loaded', new_vaccine_doses_administered FROM build_vaccinations
    UNION ALL
    SELECT 'government_measures', 'loaded', NULL FROM build_government_measures
)
SELECT feeds.feed, items.item, count(e.item) AS row_count, coalesce(sum(amount), 0)::BIGINT AS total
FROM unnest(['cases_deaths', 'vaccinations', 'government_measures']) feeds(feed)
CROSS JOIN unnest(
    ['received', 'repeated', 'not_country', 'too_early', 'bad_date', 'negative', 'kept', 'added', 'loaded']
) items(item)
LEFT JOIN entries e ON e.feed = feeds.feed AND e.item = items.item
GROUP BY ALL
