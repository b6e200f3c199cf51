-- Every selected brand in every observed slice.
-- uses: pulled_scores, brand_selection
SELECT market, date, country, s.region, topic, platform, asset, b.is_owned,
    coalesce(p.visibility, 0) AS visibility, coalesce(p.share_of_voice, 0) AS share_of_voice, p.average_position
FROM (SELECT DISTINCT market, date, country, region, topic, platform FROM pulled_scores) s
JOIN brand_selection b USING (market)
LEFT JOIN pulled_scores p USING (market, date, country, topic, platform, asset)
