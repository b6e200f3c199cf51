-- The missing, unreadable and over-long cells of each stored column.
-- uses: cell_days
WITH cells AS (
    SELECT 'scores' AS fact, column_name, cell
    FROM (SELECT * EXCLUDE (seq, load_date) FROM stored_scores)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'citations', column_name, cell
    FROM (SELECT * EXCLUDE (load_date) FROM stored_citations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT fact, column_name,
    column_name IN ('date', 'topic', 'platform')
        OR (fact = 'scores' AND column_name NOT IN ('average_position', 'positive_sentiment')) AS required,
    count(*) FILTER (coalesce(cell, '') = '') AS missing,
    count(*) FILTER (cell <> '' AND CASE
        WHEN column_name = 'date' THEN day IS NULL
        WHEN column_name IN ('visibility', 'share_of_voice', 'average_position', 'positive_sentiment')
            THEN NOT regexp_full_match(trim(cell, $ws), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    END) AS unreadable,
    count(*) FILTER (length(cell) > 200 AND column_name IN (
        'country', 'region', 'topic', 'platform', 'asset', 'category', 'hostname', 'domain', 'author'
    )) AS too_long
FROM cells LEFT JOIN cell_days USING (cell)
GROUP BY fact, column_name
