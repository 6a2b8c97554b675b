-- The lines, header included, of the accepted case files: their eight values, and whether they are good.
WITH bound AS (
    SELECT *, list_transform(names, lambda name: fields[list_position(header, name)]) AS texts
    FROM download_lines,
        (SELECT [
            'date_reported', 'country', 'country_code', 'who_region',
            'new_cases', 'cumulative_cases', 'new_deaths', 'cumulative_deaths'
        ] AS names)
    WHERE feed = 'cases_deaths' AND list_sort(list_filter(header, lambda name: name IN names)) = list_sort(names)
)
SELECT
    download_id,
    line_number,
    texts,
    coalesce(
        len(fields) = len(header)
            AND texts[1] SIMILAR TO '\d{4}-\d\d-\d\d' AND year(TRY_CAST(texts[1] AS DATE)) > 0
            AND len(list_filter(texts[5:], lambda text: text NOT SIMILAR TO '-?\d{1,18}(\.0)?')) = 0,
        false
    ) AS good
FROM bound
