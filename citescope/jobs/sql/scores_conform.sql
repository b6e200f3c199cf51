-- The typed score table.
-- uses: accepted_scores
SELECT date, coalesce(first(country ORDER BY seq), '') AS country, coalesce(first(region ORDER BY seq), '') AS region,
    coalesce(first(topic ORDER BY seq), '') AS topic, coalesce(first(platform ORDER BY seq), '') AS platform,
    coalesce(first(asset ORDER BY class, seq), '') AS asset, bool_or(is_owned) AS is_owned,
    max(coalesce(metrics[1], 0)) AS visibility, max(coalesce(metrics[2], 0)) AS share_of_voice,
    any_value(metrics[3] ORDER BY seq) AS average_position, any_value(metrics[4] ORDER BY seq) AS positive_sentiment
FROM accepted_scores
GROUP BY date, names
