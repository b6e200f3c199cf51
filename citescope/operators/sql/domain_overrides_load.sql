-- One label per market and listed domain.
-- uses: key_labels
SELECT market, listed AS domain, first(label ORDER BY seq DESC) AS label, count(*) AS line_count
FROM (SELECT *, rtrim(lower(trim(domain, $ws)), '.') AS listed FROM citation_domains)
LEFT JOIN key_labels ON key = category
WHERE listed <> ''
GROUP BY market, listed
