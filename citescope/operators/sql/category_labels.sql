-- The label of every category key of the provider's.
-- uses: all_citations, key_labels
SELECT citation_category, label, count(*) AS citations
FROM all_citations JOIN key_labels ON key = citation_category
GROUP BY ALL
