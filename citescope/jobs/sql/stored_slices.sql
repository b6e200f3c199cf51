-- The slicer columns of both stored facts, without the unmapped rows.
-- uses: placed_scores, placed_citations
SELECT 'fact_scores_summarized' AS fact, date, topic, platform, country, region FROM placed_scores WHERE NOT unmapped
UNION ALL
SELECT 'fact_raw_citations', date, topic, platform, country, region FROM placed_citations WHERE NOT unmapped
