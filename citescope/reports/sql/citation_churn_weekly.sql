-- Per topic and week, the URLs that are new, kept, back or lost.
-- uses: dated_citations
WITH weekly AS (
    SELECT *, week = min(week) OVER (PARTITION BY market, topic, url) AS is_new
    FROM (SELECT DISTINCT market, trim(topic, $ws) AS topic, week, url FROM dated_citations)
    WHERE topic <> '' AND url IS NOT NULL
)
SELECT market, topic, week, count(*) FILTER (is_new) AS new_urls, count(*) FILTER (NOT is_new AND held) AS kept_urls,
    count(*) FILTER (NOT is_new AND held IS NULL) AS returning_urls, count(*) FILTER (is_new IS NULL) AS lost_urls
FROM weekly
FULL JOIN (SELECT market, topic, week + 7 AS week, url, true AS held FROM weekly) USING (market, topic, week, url)
WHERE week <= DATE '2026-11-09'
GROUP BY ALL
