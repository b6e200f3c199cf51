-- The country, region and market of each pair of stored cells.
-- uses: mapped_regions, market_countries
WITH cells AS (
    SELECT 'scores' AS fact, country AS country_cell, region AS region_cell, count(*) AS row_count
    FROM stored_scores GROUP BY ALL
    UNION ALL SELECT 'citations', country, region, count(*) FROM stored_citations GROUP BY ALL
), labels AS (
    SELECT lower(trim(region, $ws)) AS label_key, min(trim(region, $ws)) AS label
    FROM country_regions WHERE trim(region, $ws) <> '' GROUP BY 1
), countries AS (
    SELECT cells.*, label,
        CASE
            WHEN trim(country_cell, $ws) <> '' THEN trim(country_cell, $ws)
            WHEN label IS NULL THEN nullif(trim(region_cell, $ws), '')
        END AS country
    FROM cells LEFT JOIN labels ON label_key = lower(trim(region_cell, $ws))
), resolved AS (
    SELECT c.*, CASE WHEN label IS NOT NULL AND trim(country_cell, $ws) <> '' THEN label ELSE m.region END AS region
    FROM countries c LEFT JOIN mapped_regions m ON m.country_key = lower(c.country)
)
SELECT fact, country_cell, region_cell, country, region, country IS NOT NULL AND region IS NULL AS unmapped,
    (SELECT min(market) FROM market_countries m WHERE m.country = r.country) AS market, row_count
FROM resolved r
