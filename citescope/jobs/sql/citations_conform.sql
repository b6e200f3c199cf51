-- The typed citation table.
-- uses: placed_citations
SELECT date, coalesce(topic, '') AS topic, coalesce(platform, '') AS platform, nullif(category, '') AS category,
    nullif(mentioned, '') AS mentioned, nullif(url, '') AS url, nullif(hostname, '') AS hostname,
    nullif(domain, '') AS domain, nullif(path, '') AS path, nullif(author, '') AS author,
    nullif(prompt, '') AS prompt, nullif(tags, '') AS tags, country, region
FROM placed_citations
WHERE NOT unmapped AND date IS NOT NULL
    AND len([1 FOR name IN [topic, platform, category, hostname, domain, author, country, region]
        IF length(name) > 200]) = 0
