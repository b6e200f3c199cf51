-- The stored score lines, merged by their caseless key.
-- uses: keyed_scores
SELECT min(seq) AS first_seq, count(*) AS line_count, date,
    first(country ORDER BY seq) AS country, first(region ORDER BY seq) AS region,
    first(topic ORDER BY seq) AS topic, first(platform ORDER BY seq) AS platform,
    first(asset ORDER BY class, seq) AS asset, bool_or(is_owned) AS is_owned,
    max(coalesce(numerals[1]::DOUBLE, 0)) AS visibility, max(coalesce(numerals[2]::DOUBLE, 0)) AS share_of_voice,
    any_value(numerals[3]::DOUBLE ORDER BY seq) AS average_position,
    any_value(numerals[4]::DOUBLE ORDER BY seq) AS positive_sentiment
FROM keyed_scores
GROUP BY date, names
