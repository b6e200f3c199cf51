-- The stored citation fact of every market after enrichment.
-- uses: enriched_citations
SELECT * EXCLUDE (known_author, family, lookup_key, stored_cells) FROM enriched_citations
