-- The visibility answers that are dated in the scan period or undated.
-- uses: cell_days
SELECT seq, market, day AS date, a.topic.name AS topic, a.model.name AS platform, region AS country,
    prompt, tags, mentions
FROM answers a LEFT JOIN cell_days ON cell = a.date
WHERE analysis_type = 'visibility' AND (day IS NULL OR day BETWEEN DATE '2026-09-01' AND DATE '2026-11-09')
