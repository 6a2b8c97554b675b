WITH days AS (
    SELECT *, date - (row_number() OVER same_policy)::INTEGER AS island
    FROM build_government_measures
    WINDOW same_policy AS (
        PARTITION BY
            countrycode,
            stringencyindex_average,
            governmentresponseindex_average,
            containmenthealthindex_average,
            economicsupportindex
        ORDER BY date
    )
),
periods AS (
    SELECT countrycode, min(date) AS valid_from, max(date) AS valid_to, count(*)::INTEGER AS days, COLUMNS('index'), island
    FROM days
    GROUP BY ALL
)
SELECT * EXCLUDE (island) FROM periods
