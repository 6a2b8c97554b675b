WITH latest AS (
    SELECT measure, country_code, country_name, max(date_reported) AS as_of, arg_max(rate, date_reported) AS value
    FROM (UNPIVOT located_case_fact ON COLUMNS('^cumulative_.*_per_million') INTO NAME measure VALUE rate)
    GROUP BY ALL
)
SELECT
    measure,
    (row_number() OVER (PARTITION BY measure ORDER BY value DESC, country_code))::INTEGER AS rank,
    * EXCLUDE (measure)
FROM latest
QUALIFY rank <= 10
