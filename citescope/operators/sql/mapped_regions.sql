-- The region of each folded country that has exactly one.
SELECT lower(trim(country, $ws)) AS country_key, min(trim(region, $ws)) AS region
FROM country_regions
WHERE trim(country, $ws) <> '' AND trim(region, $ws) <> ''
GROUP BY 1
HAVING count(DISTINCT trim(region, $ws)) = 1
