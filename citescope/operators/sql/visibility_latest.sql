-- The last delivered figures of each score key.
-- uses: visibility_versions
SELECT
    market, date, country, topic, platform, asset, bool_or(is_owned) OVER score AS is_owned,
    visibility, share_of_voice, average_position
FROM visibility_versions
WINDOW score AS (PARTITION BY market, date, country, topic, platform, asset)
QUALIFY seq = max(seq) OVER score
