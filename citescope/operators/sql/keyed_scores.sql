-- The stored score lines with their caseless key and the class of their spelling.
-- uses: placed_scores, spelling_classes
SELECT s.*, coalesce(class, 4) AS class,
    [coalesce(lower(trim(name, $ws)), '') FOR name IN [country, topic, platform, s.asset]] AS names
FROM placed_scores s LEFT JOIN spelling_classes c ON c.asset = s.asset
