-- Both facts' figures per day, country, topic and platform.
-- uses: scores_export, citations_full_export
SELECT date, lower(trim(country, $ws)) AS country, lower(trim(topic, $ws)) AS topic,
    lower(trim(platform, $ws)) AS platform, min(region) AS region, count(asset) AS score_rows,
    max(visibility) FILTER (is_owned) AS owned_visibility, sum(share_of_voice) FILTER (is_owned) AS owned_share,
    count(*) - count(asset) AS citations, count(*) FILTER (category = 'Owned') AS owned_citations,
    count(DISTINCT domain) AS domains
FROM (FROM scores_export UNION ALL BY NAME FROM citations_full_export)
WHERE date IS NOT NULL AND trim(country, $ws) <> '' AND trim(topic, $ws) <> '' AND trim(platform, $ws) <> ''
GROUP BY 1, 2, 3, 4
