-- The posts and videos of recent stored citations whose author is unknown.
-- uses: stored_authors
SELECT family AS kind, lookup_key, count(*) AS citations
FROM stored_authors
WHERE (date IS NULL OR date >= DATE '2026-10-11') AND known_author IS NULL AND lookup_key IS NOT NULL
GROUP BY ALL
