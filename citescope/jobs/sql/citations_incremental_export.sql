-- The citation fact of every market after a refresh.
-- uses: pulled_citations, enriched_citations, market_watermarks
WITH refreshed AS (
    SELECT c.* EXCLUDE (seq, place, unmapped), true AS may_ask
    FROM pulled_citations c JOIN market_watermarks USING (market)
    WHERE NOT unmapped AND (date IS NULL OR date >= pull_from)
    UNION ALL
    SELECT c.* EXCLUDE (stored_cells), date IS NULL
    FROM enriched_citations c JOIN market_watermarks USING (market)
    WHERE mode = 'incremental' AND (date IS NULL OR date < pull_from)
)
SELECT * EXCLUDE (known_author, family, lookup_key, may_ask) REPLACE (
    CASE
        WHEN bool_or(may_ask AND known_author IS NULL) OVER (PARTITION BY market, family, lookup_key) THEN author
        ELSE known_author
    END AS author
)
FROM refreshed
