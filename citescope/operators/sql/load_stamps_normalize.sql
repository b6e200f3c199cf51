-- Each stored load stamp as Toronto wall time.
WITH cells AS (
    SELECT 'scores' AS fact, load_date AS cell, count(*) AS row_count FROM stored_scores GROUP BY ALL
    UNION ALL SELECT 'citations', load_date, count(*) FROM stored_citations GROUP BY ALL
), read AS (
    SELECT *, trim(cell, $ws) AS stamp,
        regexp_full_match(
            stamp, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
        ) AS readable
    FROM cells
)
SELECT fact, cell,
    CASE
        WHEN NOT readable THEN NULL
        WHEN regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$')
            THEN timezone('America/Toronto', try_cast(stamp AS TIMESTAMPTZ))
        ELSE try_cast(stamp AS TIMESTAMP)
    END AS toronto_time,
    row_count
FROM read
WHERE stamp <> ''
