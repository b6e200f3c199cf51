-- The stored citations' derived cells beside those that enriching gives them.
-- uses: enriched_citations
SELECT market, column_name, count(*) AS row_count, count(new) FILTER (old IS NULL) AS filled,
    count(old) FILTER (old IS DISTINCT FROM new) AS changed
FROM (
    SELECT market, unnest(['domain', 'category', 'author']) AS column_name,
        nullif(unnest(stored_cells), '') AS old, unnest([domain, category, author]) AS new
    FROM enriched_citations
)
GROUP BY market, column_name
