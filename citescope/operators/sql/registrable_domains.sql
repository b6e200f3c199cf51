-- The suffix and the domain of every cited host.
-- uses: all_citations, split_urls, host_domains
SELECT d.host, suffix, domain, count(*) AS citations
FROM all_citations
LEFT JOIN split_urls u USING (url)
JOIN host_domains d ON d.host = rtrim(coalesce(nullif(lower(trim(hostname, $ws)), ''), u.host), '.')
GROUP BY ALL
