-- The stored days of every market pulled again, with their authors restored.
-- uses: pulled_citations, placed_citations, market_watermarks
WITH pulled AS (
    SELECT c.*, [coalesce(part, '') FOR part IN [market, date::VARCHAR, country, topic, platform, url]] AS identity
    FROM pulled_citations c JOIN market_watermarks USING (market)
    WHERE NOT unmapped AND repull_through IS NOT NULL AND (date IS NULL OR date <= repull_through)
), saved AS (
    SELECT author AS saved_author,
        [coalesce(part, '') FOR part IN [market, date::VARCHAR, country, topic, platform, url]] AS identity
    FROM placed_citations
    WHERE trim(author, $ws) <> '' AND regexp_matches(lower(trim(hostname, $ws)), '(photo|video|vid)\.example$')
)
SELECT market, date, topic, platform, category, mentioned, url, hostname, domain, path,
    coalesce(known_author, saved_author) AS author, prompt, tags, country, region
FROM (SELECT *, row_number() OVER (PARTITION BY identity, known_author ORDER BY seq, place) AS turn FROM pulled)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY identity ORDER BY saved_author) AS turn FROM saved)
    USING (identity, turn)
