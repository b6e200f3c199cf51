-- The last usable sentiment share of each score key.
-- uses: cell_days
SELECT
    market, day AS date, r.region.name AS country, topic, r.model.name AS platform, asset,
    arg_max(CASE WHEN positive_sentiment > 1 THEN positive_sentiment / 100 ELSE positive_sentiment END, seq) AS share
FROM sentiment_records r JOIN cell_days ON cell = r.date
WHERE day BETWEEN DATE '2026-09-01' AND DATE '2026-11-09'
    AND isfinite(positive_sentiment) AND positive_sentiment >= 0
    AND trim(r.region.name, $ws) <> '' AND trim(topic, $ws) <> ''
    AND trim(r.model.name, $ws) <> '' AND trim(asset, $ws) <> ''
GROUP BY 1, 2, 3, 4, 5, 6
