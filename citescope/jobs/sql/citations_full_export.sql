-- The backfilled citation fact of every market.
-- uses: pulled_citations
SELECT * EXCLUDE (seq, place, unmapped, known_author, family, lookup_key) FROM pulled_citations WHERE NOT unmapped
