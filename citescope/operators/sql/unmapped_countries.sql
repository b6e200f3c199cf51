-- The provider's countries that have no region.
-- uses: mapped_regions, cell_days
SELECT source, market, lower(trim(name, $ws)) AS country, count(*) AS row_count,
    min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT 'answers' AS source, market, region AS name, date FROM answers
    UNION ALL SELECT 'visibility_records', market, r.region.name, date FROM visibility_records r
    UNION ALL SELECT 'sentiment_records', market, r.region.name, date FROM sentiment_records r
)
LEFT JOIN cell_days ON cell = date
WHERE country <> '' AND country NOT IN (SELECT country_key FROM mapped_regions)
GROUP BY ALL
