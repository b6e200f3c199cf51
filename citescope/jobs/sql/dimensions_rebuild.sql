-- The members of the slicer dimensions, where case matters.
-- uses: stored_slices
SELECT DISTINCT dimension, trim(value, $ws) AS member
FROM (SELECT date::VARCHAR AS date, topic, platform, country, region FROM stored_slices)
UNPIVOT (value FOR dimension IN (date, topic, platform, country, region))
WHERE trim(value, $ws) <> ''
