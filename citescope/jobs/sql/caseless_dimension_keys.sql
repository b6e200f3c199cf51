-- The keys of the slicer dimensions over the typed facts, where case doesn't matter.
-- uses: scores_conform, citations_conform
SELECT DISTINCT dimension, lower(trim(value, $ws)) AS member_key
FROM (
    SELECT date::VARCHAR AS date, topic, platform, country, region FROM scores_conform
    UNION ALL SELECT date::VARCHAR, topic, platform, country, region FROM citations_conform
)
UNPIVOT (value FOR dimension IN (date, topic, platform, country, region))
