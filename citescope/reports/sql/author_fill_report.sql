-- The stored citations with an author per site family, before and after enrichment.
-- uses: stored_authors
SELECT name AS family, count(s.family) AS row_count, count(nullif(trim(author, $ws), '')) AS filled_before,
    count(coalesce(known_author, found_author)) AS filled_after
FROM unnest(['forum', 'video', 'photo', 'other']) names (name) LEFT JOIN stored_authors s ON s.family = name
GROUP BY name
