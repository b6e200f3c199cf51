-- One row per citation of the scanned answers.
-- uses: scanned_answers, all_citations, split_urls
SELECT seq, place::INTEGER AS place, market, date, topic, platform, nullif(trim(country, $ws), '') AS country,
    nullif(prompt, '') AS prompt, nullif(array_to_string(tags, '|'), '') AS tags,
    nullif(array_to_string(mentions, '|'), '') AS mentioned, url,
    coalesce(nullif(hostname, ''), host) AS hostname, CASE WHEN bare THEN u.path ELSE c.path END AS path,
    citation_category AS source_category
FROM scanned_answers JOIN all_citations c USING (seq) LEFT JOIN split_urls u USING (url)
