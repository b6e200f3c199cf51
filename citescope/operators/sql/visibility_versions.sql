-- Every visibility record of the scan period with a complete key.
-- uses: cell_days
SELECT
    seq, market, day AS date, r.region.name AS country, r.topic.name AS topic, r.model.name AS platform,
    r.asset.name AS asset, coalesce(r.asset.owned, false) AS is_owned, pulled_at,
    CASE WHEN isfinite(visibility_score) THEN visibility_score END AS visibility,
    CASE WHEN isfinite(r.share_of_voice) THEN r.share_of_voice END AS share_of_voice,
    CASE WHEN isfinite(r.average_position) THEN r.average_position END AS average_position
FROM visibility_records r JOIN cell_days ON cell = r.date
WHERE day BETWEEN DATE '2026-09-01' AND DATE '2026-11-09'
    AND trim(r.region.name, $ws) <> '' AND trim(r.topic.name, $ws) <> ''
    AND trim(r.model.name, $ws) <> '' AND trim(r.asset.name, $ws) <> ''
