-- The URLs with at least 0.2% of all citations.
-- uses: dated_citations
SELECT url, count(*) AS citations
FROM dated_citations
WHERE url IS NOT NULL
GROUP BY url
HAVING 500 * count(*) >= (SELECT count(url) FROM dated_citations)
