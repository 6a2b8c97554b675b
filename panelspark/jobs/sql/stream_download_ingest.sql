SELECT
    download_id,
    fetched_at,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN count(line_number) = 0 THEN 'rejected'
        ELSE 'loaded'
    END AS status,
    count(*) FILTER (good) AS good_lines,
    count(*) FILTER (NOT good AND line_number > 1) AS bad_lines
FROM downloads
LEFT JOIN case_file_lines USING (download_id)
WHERE feed = 'cases_deaths'
GROUP BY download_id, fetched_at, http_status
