-- Each labelled domain with the dated citations that fall under it.
-- uses: domain_overrides_load, answers_flatten, host_domains, key_labels
WITH cited AS (
    SELECT market, rtrim(trim(domain, $ws), '.') AS domain, date, label AS provider_label
    FROM answers_flatten
    JOIN host_domains ON host = rtrim(lower(trim(hostname, $ws)), '.')
    LEFT JOIN key_labels ON key = source_category
    WHERE date IS NOT NULL
)
SELECT market, domain, label, count(date) AS citations, count(*) FILTER (provider_label <> label) AS overridden,
    max(date) AS last_day
FROM domain_overrides_load LEFT JOIN cited USING (market, domain)
WHERE label IS NOT NULL
GROUP BY market, domain, label
