-- For every market, hostname and stored domain: the domain, its listed label and whether the host is owned.
-- uses: answers_flatten, placed_citations, host_domains, domain_overrides_load
WITH cited AS (
    SELECT c.*, rtrim(lower(trim(hostname, $ws)), '.') AS host_key, coalesce(stored_domain, d.domain) AS domain,
        rtrim(lower(trim(coalesce(stored_domain, d.domain), $ws)), '.') AS domain_key
    FROM (
        SELECT market, hostname, NULL::VARCHAR AS stored_domain FROM answers_flatten
        UNION SELECT market, hostname, nullif(domain, '') FROM placed_citations
    ) c
    LEFT JOIN host_domains d ON d.host = rtrim(lower(trim(hostname, $ws)), '.')
), owners AS (
    SELECT market, [rtrim(lower(trim(h, $ws)), '.') FOR h IN owned_hosts] AS hosts,
        [lower(trim(t, $ws)) FOR t IN owned_tokens] AS tokens
    FROM markets
)
SELECT c.market, hostname, stored_domain, c.domain, o.label AS listed_label,
    len([t FOR t IN tokens IF t <> '' AND (contains(host_key, t) OR contains(domain_key, t))]) > 0
        OR len([h FOR h IN hosts IF h <> '' AND (h IN (host_key, domain_key) OR ends_with(host_key, '.' || h))]) > 0
        AS owned
FROM cited c
JOIN owners USING (market)
LEFT JOIN domain_overrides_load o ON o.market = c.market AND o.domain = domain_key
