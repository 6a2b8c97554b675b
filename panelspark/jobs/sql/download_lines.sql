-- Every non-empty line of the fetched CSV files, with its fields and those of its file's header.
-- Fields are null where the quoting is broken.
WITH files AS (
    SELECT
        download_id,
        feed,
        list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> '')
            AS lines
    FROM downloads
    WHERE http_status = 200 AND feed <> 'location'
),
lines AS (
    SELECT download_id, feed, generate_subscripts(lines, 1) AS line_number, unnest(lines) || ',' AS line FROM files
),
split AS (
    SELECT
        * EXCLUDE (line),
        CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line, '("([^"]|"")*"|[^",]*),'),
            lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END, '')
        ) END AS fields
    FROM lines
)
SELECT line.*, list_transform(head.fields, lambda name: lower(name)) AS header
FROM split line
JOIN split head ON head.download_id = line.download_id AND head.line_number = 1
