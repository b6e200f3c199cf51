-- Each topic's top 20 tracked brands of the last 30 days by sentiment.
-- uses: tracked_sentiment
SELECT market, topic,
    (row_number() OVER (PARTITION BY market, topic ORDER BY round(share, 9) DESC, catalog_order))::INTEGER AS rank,
    asset, share
FROM (
    SELECT market, topic, asset, catalog_order, avg(share) AS share
    FROM tracked_sentiment
    WHERE date >= DATE '2026-10-11'
    GROUP BY ALL
)
QUALIFY rank <= 20
