-- The score fact of every market.
-- uses: filled_scores, spelling_classes
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY pick_order, country, topic, platform) AS place,
        [lower(trim(name, $ws)) FOR name IN [country, topic, platform, asset]] AS names
    FROM filled_scores JOIN spelling_classes USING (asset)
)
SELECT market, date, arg_min(country, place) AS country, arg_min(region, place) AS region,
    arg_min(topic, place) AS topic, arg_min(platform, place) AS platform, arg_min(asset, (class, place)) AS asset,
    bool_or(is_owned) AS is_owned, max(visibility) AS visibility, max(share_of_voice) AS share_of_voice,
    arg_min(average_position, place) FILTER (average_position IS NOT NULL) AS average_position,
    arg_min(positive_sentiment, place) FILTER (positive_sentiment IS NOT NULL) AS positive_sentiment
FROM ordered
GROUP BY market, date, names
