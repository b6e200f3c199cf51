-- Each topic's top 20 brands of the last 30 days by each figure.
-- uses: visibility_latest, topics_in_use
WITH recent AS (
    SELECT * FROM visibility_latest JOIN topics_in_use USING (market, topic) WHERE date >= DATE '2026-10-11'
), means AS (
    SELECT market, topic, asset, 'visibility' AS metric, avg(visibility) AS value FROM recent GROUP BY 1, 2, 3
    UNION ALL SELECT market, topic, asset, 'share_of_voice', avg(share_of_voice) FROM recent GROUP BY 1, 2, 3
    UNION ALL SELECT market, topic, asset, 'average_position', avg(average_position) FROM recent GROUP BY 1, 2, 3
)
SELECT market, topic, metric,
    (row_number() OVER (
        PARTITION BY market, topic, metric
        ORDER BY CASE WHEN metric = 'average_position' THEN round(value, 9) ELSE -round(value, 9) END, asset
    ))::INTEGER AS rank,
    asset, value
FROM means
WHERE value IS NOT NULL
QUALIFY rank <= 20
