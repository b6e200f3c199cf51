-- Each market's folded owned brand and aliases.
SELECT DISTINCT market, lower(trim(name, $ws)) AS brand
FROM (SELECT market, owned_asset AS name FROM markets UNION ALL SELECT market, unnest(owned_aliases) FROM markets)
WHERE trim(name, $ws) <> ''
