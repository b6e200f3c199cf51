-- The countries without exactly one region and one market.
-- uses: market_countries
WITH listed AS (
    SELECT DISTINCT lower(trim(country, $ws)) AS country, trim(region, $ws) AS region
    FROM country_regions
    WHERE trim(country, $ws) <> '' AND trim(region, $ws) <> ''
), served AS (
    SELECT DISTINCT lower(country) AS country, market FROM market_countries
)
SELECT 'several_regions' AS problem, country, string_agg(region, '|' ORDER BY region) AS detail
FROM listed GROUP BY country HAVING count(*) > 1
UNION ALL
SELECT 'no_region', country, string_agg(market, '|' ORDER BY market)
FROM served WHERE country NOT IN (SELECT country FROM listed) GROUP BY country
UNION ALL
SELECT 'several_markets', country, string_agg(market, '|' ORDER BY market)
FROM served GROUP BY country HAVING count(*) > 1
