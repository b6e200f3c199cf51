-- The caseless keys that several dated score lines share.
-- uses: keyed_scores
SELECT date, names[1] AS country, names[2] AS topic, names[3] AS platform, names[4] AS asset,
    count(*) AS line_count, count(DISTINCT coalesce(s.asset, '')) AS spellings, min(seq) AS first_seq
FROM keyed_scores s
WHERE date IS NOT NULL
GROUP BY date, names
HAVING count(*) > 1
