-- The stored citations with their day, geography and market.
-- uses: geography_resolve, cell_days
SELECT s.* REPLACE (day AS date, g.country AS country, g.region AS region), g.unmapped, g.market
FROM stored_citations s
JOIN geography_resolve g ON fact = 'citations'
    AND country_cell IS NOT DISTINCT FROM s.country AND region_cell IS NOT DISTINCT FROM s.region
LEFT JOIN cell_days ON cell = s.date
