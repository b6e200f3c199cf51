-- Each market's next citation pull.
-- uses: placed_citations
WITH marks AS (
    SELECT m.market, max(date) FILTER (date < DATE '2026-11-10') AS watermark, max(date) AS last_day
    FROM markets m LEFT JOIN placed_citations USING (market)
    GROUP BY m.market
)
SELECT market, CASE WHEN watermark IS NULL THEN 'full' ELSE 'incremental' END AS mode, watermark,
    coalesce(watermark, DATE '2026-09-01') AS pull_from, DATE '2026-11-09' AS pull_through,
    CASE WHEN last_day > DATE '2026-11-09' THEN DATE '2026-11-09' ELSE last_day END AS repull_through,
    (
        SELECT count(*) FROM placed_citations c
        WHERE c.market = m.market AND m.watermark IS NOT NULL AND (c.date IS NULL OR c.date < m.watermark)
    ) AS kept_rows
FROM marks m
