-- How each topic's citations concentrate on a few sites.
-- uses: dated_citations
SELECT market, topic, sum(cited)::BIGINT AS citations, count(*) AS sites, max(cited / total) AS top_share,
    sum(pow(cited / total, 2)) AS concentration, count(*) FILTER (5 * (so_far - cited) < 4 * total) AS sites_for_80
FROM (
    SELECT *, sum(cited) OVER (PARTITION BY market, topic) AS total,
        sum(cited) OVER (PARTITION BY market, topic ORDER BY cited DESC, site) AS so_far
    FROM (SELECT market, trim(topic, $ws) AS topic, site, count(*) AS cited FROM dated_citations GROUP BY 1, 2, 3)
    WHERE topic <> '' AND site IS NOT NULL
)
GROUP BY market, topic
