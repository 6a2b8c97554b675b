WITH keyed AS (
    SELECT 'cases_deaths' AS feed, count(*) AS lines, count(DISTINCT line) AS variants
    FROM (SELECT * EXCLUDE (download_id) FROM ingest_cases_csv) line
    GROUP BY country_code, date_reported
    UNION ALL
    SELECT 'vaccinations', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (download_id) FROM vaccination_file_lines) line
    GROUP BY location_key, date
    UNION ALL
    SELECT 'government_measures', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (download_id) FROM ingest_policy_csv WHERE countrycode || date IS NOT NULL) line
    GROUP BY countrycode, date
    UNION ALL
    SELECT 'locations', count(*), count(DISTINCT line)
    FROM (SELECT * EXCLUDE (download_id) FROM ingest_locations_json WHERE alpha_2 || alpha_3 || name IS NOT NULL) line
    GROUP BY alpha_2
)
SELECT
    feed,
    coalesce(sum(lines), 0)::BIGINT AS lines,
    count(lines) AS row_count,
    count(*) FILTER (variants > 1) AS contested_rows
FROM (VALUES ('cases_deaths'), ('vaccinations'), ('government_measures'), ('locations')) feeds(feed)
LEFT JOIN keyed USING (feed)
GROUP BY feed
