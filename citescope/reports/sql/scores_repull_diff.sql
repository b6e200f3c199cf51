-- The stored and the latest visibility of each caseless score key, compared.
-- uses: keyed_scores, visibility_latest, brand_selection, mapped_regions
WITH stored AS (
    SELECT date, names, true AS is_stored,
        max(CASE WHEN isfinite(figure) THEN figure WHEN cells[1] IS NULL THEN 0 END) AS old
    FROM (SELECT *, try_cast(numerals[1] AS DOUBLE) AS figure FROM keyed_scores)
    WHERE date BETWEEN DATE '2026-09-01' AND DATE '2026-11-09'
    GROUP BY date, names
), latest AS (
    SELECT date, [lower(trim(name, $ws)) FOR name IN [country, topic, platform, asset]] AS names,
        max(coalesce(visibility, 0)) AS new, bool_or(pick_order IS NOT NULL AND region IS NOT NULL) AS is_published
    FROM visibility_latest
    LEFT JOIN brand_selection USING (market, asset)
    LEFT JOIN mapped_regions ON country_key = lower(trim(country, $ws))
    WHERE market IN (SELECT market FROM markets)
    GROUP BY ALL
), compared AS (
    SELECT date, names[1] AS country, is_stored, is_published, old, abs(coalesce(new, 0) - old) AS change
    FROM stored FULL JOIN latest USING (date, names)
)
SELECT date, country, count(is_stored) AS stored_keys, count(*) FILTER (change > 1e-9) AS revised_keys,
    count(is_stored) - count(old) AS unreadable_keys,
    count(*) FILTER (is_stored IS NULL AND is_published) AS new_keys,
    count(*) FILTER (is_stored IS NULL AND NOT is_published) AS unpublished_keys,
    max(change) FILTER (change > 1e-9) AS largest_change
FROM compared
GROUP BY date, country
