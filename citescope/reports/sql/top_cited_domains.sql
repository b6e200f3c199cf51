-- Each topic's 20 most cited domains.
-- uses: answers_flatten, host_domains
SELECT market, topic,
    (row_number() OVER (PARTITION BY market, topic ORDER BY citations DESC, domain))::INTEGER AS rank,
    domain, citations, answers, citations / sum(citations) OVER (PARTITION BY market, topic) AS share
FROM (
    SELECT market, trim(topic, $ws) AS topic, domain, count(*) AS citations, count(DISTINCT seq) AS answers
    FROM answers_flatten JOIN host_domains ON host = rtrim(lower(trim(hostname, $ws)), '.')
    WHERE date IS NOT NULL AND trim(topic, $ws) <> ''
    GROUP BY 1, 2, 3
)
QUALIFY rank <= 20
