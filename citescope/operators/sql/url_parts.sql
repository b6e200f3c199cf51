-- The parts of every cited URL.
-- uses: all_citations, split_urls
SELECT url, host, path, segments, v_param, citations
FROM (SELECT url, count(*) AS citations FROM all_citations GROUP BY url) JOIN split_urls USING (url)
