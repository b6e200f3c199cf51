-- The sentiment of tracked brands in topics in use.
-- uses: sentiment_latest, topics_in_use, tracked_assets_resolve
SELECT market, date, country, topic, platform, asset, share, catalog_order
FROM sentiment_latest JOIN topics_in_use USING (market, topic) JOIN tracked_assets_resolve USING (market, asset)
