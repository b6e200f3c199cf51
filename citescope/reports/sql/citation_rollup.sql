-- The stored citations by region, country and platform, with subtotals.
-- uses: placed_citations
SELECT (3 - grouping(region) - grouping(country) - grouping(platform))::INTEGER AS level, region, country, platform,
    count(*) AS citations, count(DISTINCT url) FILTER (trim(url, $ws) <> '') AS urls,
    count(*) FILTER (trim(author, $ws) <> '') AS with_author
FROM (
    SELECT region, lower(country) AS country, nullif(lower(trim(platform, $ws)), '') AS platform, url, author
    FROM placed_citations
    WHERE NOT unmapped AND date BETWEEN DATE '2026-09-01' AND DATE '2026-11-09'
)
GROUP BY ROLLUP (region, country, platform)
HAVING count(*) > 0
