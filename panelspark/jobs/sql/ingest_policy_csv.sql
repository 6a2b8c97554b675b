WITH bound AS (
    SELECT *, list_transform(names, lambda name: fields[list_position(header, name)]) AS texts
    FROM download_lines,
        (SELECT [
            'countryname', 'countrycode', 'jurisdiction', 'date', 'stringencyindex_average',
            'governmentresponseindex_average', 'containmenthealthindex_average', 'economicsupportindex'
        ] AS names)
    WHERE feed = 'government_measures' AND list_sort(list_filter(header, lambda name: name IN names)) = list_sort(names)
)
SELECT
    download_id,
    texts[1] AS countryname,
    texts[2] AS countrycode,
    texts[3] AS jurisdiction,
    texts[4] AS date,
    texts[5]::DOUBLE AS stringencyindex_average,
    texts[6]::DOUBLE AS governmentresponseindex_average,
    texts[7]::DOUBLE AS containmenthealthindex_average,
    texts[8]::DOUBLE AS economicsupportindex
FROM bound
WHERE line_number > 1
    AND len(fields) = len(header)
    AND len(list_filter(texts[5:], lambda text: text NOT SIMILAR TO '-?\d+(\.\d+)?')) = 0
