-- The stored score lines with their day and geography, and each metric cell's numeral.
-- uses: geography_resolve, cell_days
SELECT s.seq, day AS date, g.country, g.region, g.unmapped, s.topic, s.platform, s.asset,
    coalesce(lower(trim(s.is_owned, $ws)) IN ('true', '1', 'yes'), false) AS is_owned,
    [nullif(trim(cell, $ws), '') FOR cell IN [visibility, share_of_voice, average_position, positive_sentiment]]
        AS cells,
    [CASE WHEN regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN c END FOR c IN cells] AS numerals
FROM stored_scores s
JOIN geography_resolve g
    ON fact = 'scores' AND country_cell IS NOT DISTINCT FROM s.country AND region_cell IS NOT DISTINCT FROM s.region
LEFT JOIN (SELECT cell AS date_cell, day FROM cell_days) ON date_cell = s.date
