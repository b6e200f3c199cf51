-- Each brand's weekly sentiment per topic.
-- uses: sentiment_latest, visibility_latest
SELECT market, topic, lower(trim(asset, $ws)) AS brand, date_trunc('week', date)::DATE AS week,
    count(*) AS records, count(*) - count(is_owned) AS unmatched, avg(share) AS mean_share,
    sum(share * visibility) FILTER (visibility > 0) / sum(visibility) FILTER (visibility > 0) AS weighted_share
FROM sentiment_latest LEFT JOIN visibility_latest USING (market, date, country, topic, platform, asset)
GROUP BY ALL
