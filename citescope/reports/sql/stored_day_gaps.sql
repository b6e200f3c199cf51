-- The days without rows before each market's last stored one, joined into runs.
-- uses: geography_resolve, cell_days
WITH stored AS (
    SELECT DISTINCT s.fact, market, day
    FROM (
        SELECT 'scores' AS fact, date, country, region FROM stored_scores
        UNION SELECT 'citations', date, country, region FROM stored_citations
    ) s
    JOIN geography_resolve g ON g.fact = s.fact
        AND country_cell IS NOT DISTINCT FROM s.country AND region_cell IS NOT DISTINCT FROM s.region
    JOIN cell_days ON cell = s.date
    WHERE market IS NOT NULL AND day BETWEEN DATE '2026-09-01' AND DATE '2026-11-09'
), missing AS (
    SELECT fact, market, unnest(generate_series(DATE '2026-09-01', max(day), INTERVAL 1 DAY))::DATE AS day
    FROM stored GROUP BY fact, market
    EXCEPT FROM stored
)
SELECT fact, market, min(day) AS gap_from, max(day) AS gap_through, count(*)::INT AS days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY fact, market ORDER BY day))::INT AS run FROM missing)
GROUP BY fact, market, run
