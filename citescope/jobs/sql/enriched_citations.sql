-- Every market's stored citations with all derived columns worked out anew.
-- uses: stored_authors, category_rules, key_labels
SELECT s.market, date, nullif(topic, '') AS topic, nullif(platform, '') AS platform,
    coalesce(listed_label, CASE WHEN owned THEN 'Owned' ELSE label END) AS category,
    nullif(mentioned, '') AS mentioned, nullif(url, '') AS url, nullif(s.hostname, '') AS hostname, r.domain,
    nullif(path, '') AS path, coalesce(known_author, found_author) AS author, nullif(prompt, '') AS prompt,
    nullif(tags, '') AS tags, country, region, known_author, family, lookup_key,
    [s.domain, s.category, s.author] AS stored_cells
FROM stored_authors s
JOIN category_rules r ON r.market = s.market
    AND r.hostname IS NOT DISTINCT FROM s.hostname AND r.stored_domain IS NOT DISTINCT FROM nullif(s.domain, '')
LEFT JOIN key_labels ON key = s.category
WHERE NOT unmapped
