WITH files AS (
    SELECT download_id, TRY_CAST(regexp_replace(body, '^\x{FEFF}', '') AS JSON) -> '$[*]' AS records
    FROM downloads
    WHERE feed = 'location' AND http_status = 200
),
objects AS (
    SELECT download_id, unnest(records) AS record
    FROM files
    WHERE len(list_filter(records, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
)
SELECT
    download_id,
    record ->> 'name' AS name,
    record ->> 'alpha-2' AS alpha_2,
    record ->> 'alpha-3' AS alpha_3,
    record ->> 'country-code' AS country_code,
    record ->> 'iso_3166-2' AS iso_3166_2,
    record ->> 'region' AS region,
    record ->> 'sub-region' AS sub_region,
    record ->> 'intermediate-region' AS intermediate_region,
    record ->> 'region-code' AS region_code,
    record ->> 'sub-region-code' AS sub_region_code,
    record ->> 'intermediate-region-code' AS intermediate_region_code
FROM objects
