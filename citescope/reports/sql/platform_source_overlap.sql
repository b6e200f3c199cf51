-- Per topic, the sites that two platforms share.
-- uses: dated_citations
WITH sets AS (
    SELECT lower(trim(topic, $ws)) AS topic, lower(trim(platform, $ws)) AS platform, list(DISTINCT site) AS sites
    FROM dated_citations
    WHERE site IS NOT NULL AND trim(topic, $ws) <> '' AND trim(platform, $ws) <> ''
    GROUP BY 1, 2
)
SELECT a.topic, a.platform AS platform_a, b.platform AS platform_b, len(a.sites) AS sites_a, len(b.sites) AS sites_b,
    len(list_intersect(a.sites, b.sites)) AS shared, shared / (sites_a + sites_b - shared) AS jaccard
FROM sets a JOIN sets b ON a.topic = b.topic AND a.platform < b.platform
