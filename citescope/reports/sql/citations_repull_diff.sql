-- The stored and the freshly pulled citations, paired off one to one.
-- uses: placed_citations, answers_flatten
WITH numbered AS (
    SELECT side, date, country, [coalesce(part, '') FOR part IN [topic, platform, url]] AS identity,
        row_number() OVER (PARTITION BY side, date, country, identity) AS turn
    FROM (
        SELECT 'stored' AS side, date, country, topic, platform, url FROM placed_citations
        UNION ALL SELECT 'fresh', date, country, topic, platform, url FROM answers_flatten
    )
    WHERE country IS NOT NULL AND date BETWEEN DATE '2026-09-01' AND DATE '2026-11-09'
)
SELECT date, country, count(s.side || f.side) AS matched, count(*) - count(f.side) AS only_stored,
    count(*) - count(s.side) AS only_fresh
FROM (FROM numbered WHERE side = 'stored') s
FULL JOIN (FROM numbered WHERE side = 'fresh') f USING (date, country, identity, turn)
GROUP BY ALL
