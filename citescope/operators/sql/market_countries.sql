-- Each market's trimmed countries.
SELECT DISTINCT market, trim(piece, $ws) AS country
FROM (SELECT market, unnest(string_split(countries, ',')) AS piece FROM markets)
WHERE trim(piece, $ws) <> ''
