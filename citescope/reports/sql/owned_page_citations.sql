-- The client's own cited pages.
-- uses: pulled_authors, citation_categories, split_urls
SELECT market, site, '/' || coalesce(array_to_string(segments, '/'), '') AS page_path, count(*) AS citations,
    count(DISTINCT seq) AS answers, count(DISTINCT nullif(lower(trim(prompt, $ws)), '')) AS prompts,
    count(DISTINCT nullif(lower(trim(platform, $ws)), '')) AS platforms, min(date) AS first_day, max(date) AS last_day
FROM pulled_authors JOIN citation_categories USING (seq, place) JOIN split_urls USING (url)
WHERE date IS NOT NULL AND category = 'Owned' AND site IS NOT NULL AND trim(url, $ws) <> ''
GROUP BY ALL
