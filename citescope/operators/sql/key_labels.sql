-- The display label of every category key.
-- uses: all_citations
WITH keys AS (
    SELECT key, [w FOR w IN regexp_split_to_array(lower(key), '[_' || $ws || ']') IF w <> ''] AS words
    FROM (
        SELECT citation_category AS key FROM all_citations
        UNION SELECT category FROM citation_domains
        UNION SELECT category FROM stored_citations
    )
)
SELECT key,
    CASE
        WHEN words IN (['earned', 'institutions'], ['institution']) THEN 'Institutions'
        WHEN len(words) > 0 THEN array_to_string([
            CASE WHEN w = 'pr' THEN 'PR' ELSE array_to_string(
                [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(w, '\p{L}+|\P{L}+')], ''
            ) END
            FOR w IN words
        ], ' ')
    END AS label
FROM keys
