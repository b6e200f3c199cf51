-- Every market's citations with all derived columns, unmapped ones too.
-- uses: pulled_authors, citation_categories, mapped_regions
SELECT seq, place, market, date, topic, platform, category, mentioned, url, hostname, domain, path,
    coalesce(url_author, found_author) AS author, prompt, tags, country, region,
    country IS NOT NULL AND region IS NULL AS unmapped, url_author AS known_author, family, lookup_key
FROM pulled_authors
JOIN citation_categories USING (seq, place)
LEFT JOIN mapped_regions ON country_key = lower(country)
