-- Each market's tracked brands, from its catalog or else from the stored scores.
-- uses: owned_names
WITH listed AS (
    SELECT e.market, entry.name AS asset, min(place) AS place,
        bool_or(coalesce(entry.is_owned, false) OR o.brand IS NOT NULL) AS is_owned
    FROM (
        SELECT market, unnest(tracked_assets) AS entry, generate_subscripts(tracked_assets, 1) AS place FROM markets
    ) e
    LEFT JOIN owned_names o ON o.market = e.market AND o.brand = lower(trim(entry.name, $ws))
    WHERE trim(entry.name, $ws) <> ''
    GROUP BY 1, 2
), uncatalogued AS (
    SELECT * FROM markets WHERE market NOT IN (SELECT market FROM listed)
), lines AS (
    SELECT m.market, s.seq, trim(s.asset, $ws) AS asset, trim(s.positive_sentiment, $ws) <> '' AS has_sentiment,
        coalesce(lower(trim(s.is_owned, $ws)) IN ('true', '1', 'yes'), false) OR o.brand IS NOT NULL AS is_owned
    FROM uncatalogued m
    JOIN stored_scores s ON trim(s.asset, $ws) <> ''
    LEFT JOIN owned_names o ON o.market = m.market AND o.brand = lower(trim(s.asset, $ws))
), recovered AS (
    SELECT market, asset, place, is_owned
    FROM (
        SELECT market, asset, seq AS place, is_owned FROM lines WHERE is_owned OR has_sentiment
        UNION ALL
        SELECT market, trim(owned_asset, $ws), NULL, true FROM uncatalogued WHERE trim(owned_asset, $ws) <> ''
    )
    QUALIFY row_number() OVER (PARTITION BY market, lower(asset) ORDER BY place NULLS LAST) = 1
)
SELECT market, asset, is_owned,
    (row_number() OVER (PARTITION BY market ORDER BY place NULLS LAST))::INTEGER AS catalog_order, source
FROM (SELECT *, 'catalog' AS source FROM listed UNION ALL SELECT *, 'scores' FROM recovered)
