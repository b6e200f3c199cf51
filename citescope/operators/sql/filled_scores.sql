-- The zero-filled scores with their sentiment, before spellings are merged.
-- uses: scores_zero_fill, tracked_sentiment, brand_selection
SELECT z.*, s.share AS positive_sentiment, b.pick_order
FROM scores_zero_fill z
JOIN brand_selection b USING (market, asset)
LEFT JOIN tracked_sentiment s USING (market, date, country, topic, platform, asset)
