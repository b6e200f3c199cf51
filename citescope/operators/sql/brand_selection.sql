-- The brands that each market reports on.
-- uses: brand_top_by_metric, brand_top_by_sentiment, tracked_assets_resolve, visibility_latest, owned_names
WITH ranked AS (
    SELECT market, asset, 'metric' AS reason, 1 AS stage, topic,
        list_position(['visibility', 'share_of_voice', 'average_position'], metric) AS metric, rank
    FROM brand_top_by_metric
    UNION ALL SELECT market, asset, 'sentiment', 2, topic, 0, rank FROM brand_top_by_sentiment
), configured AS (
    SELECT market, trim(name, $ws) AS name, lower(trim(name, $ws)) AS brand, reason, place
    FROM (
        SELECT market, owned_asset AS name, 'primary' AS reason, 0 AS place FROM markets
        UNION ALL SELECT market, unnest(owned_aliases), 'alias', generate_subscripts(owned_aliases, 1) FROM markets
    )
), added AS (
    SELECT market,
        coalesce((
            SELECT arg_max(t.asset, t.catalog_order) FROM tracked_assets_resolve t
            WHERE t.market = c.market AND lower(trim(t.asset, $ws)) = c.brand
        ), name) AS asset,
        reason, 3, '', 0, place
    FROM configured c
    WHERE brand <> ''
        AND NOT EXISTS (FROM ranked r WHERE r.market = c.market AND lower(trim(r.asset, $ws)) = c.brand)
        AND (reason = 'primary' OR EXISTS (
            FROM visibility_latest v
            WHERE v.market = c.market AND lower(trim(v.asset, $ws)) = c.brand AND v.visibility > 0
        ))
    QUALIFY row_number() OVER (PARTITION BY market, brand ORDER BY place) = 1
), first_picks AS (
    SELECT * FROM (FROM ranked UNION ALL FROM added)
    WHERE market IN (SELECT market FROM markets)
    QUALIFY row_number() OVER (PARTITION BY market, asset ORDER BY stage, topic, metric, rank) = 1
)
SELECT market, asset,
    (row_number() OVER (PARTITION BY market ORDER BY stage, topic, metric, rank))::INTEGER AS pick_order, reason,
    EXISTS (FROM owned_names o WHERE o.market = p.market AND o.brand = lower(trim(p.asset, $ws)))
        OR EXISTS (FROM visibility_latest v WHERE v.market = p.market AND v.asset = p.asset AND v.is_owned)
        OR EXISTS (FROM tracked_assets_resolve t WHERE t.market = p.market AND t.asset = p.asset AND t.is_owned)
        AS is_owned
FROM first_picks p
