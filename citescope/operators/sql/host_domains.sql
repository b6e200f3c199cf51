-- The suffix and the domain of every host, by trying every rule on it.
-- uses: all_citations, split_urls
WITH hosts AS (
    SELECT DISTINCT rtrim(lower(trim(name, $ws)), '.') AS host, string_split(host, '.') AS labels
    FROM (
        SELECT hostname AS name FROM all_citations
        UNION SELECT hostname FROM stored_citations
        UNION SELECT u.host FROM split_urls u
    )
    WHERE host <> ''
), rules AS (
    SELECT starts_with(suffix, '!') AS is_exception, string_split(ltrim(suffix, '!'), '.') AS rule
    FROM suffix_rules
    WHERE NOT is_private
), matches AS (
    SELECT host, coalesce(max(len(rule) - 1) FILTER (is_exception), max(len(rule))) AS size
    FROM hosts JOIN rules ON len(rule) <= len(labels) AND rule[-1] IN ('*', labels[-1])
    WHERE list_bool_and([rule[-i] IN ('*', labels[-i]) FOR i IN range(1, len(rule) + 1)])
    GROUP BY host
)
SELECT host, array_to_string(labels[len(labels) - size + 1:], '.') AS suffix,
    CASE
        WHEN size IS NOT NULL THEN array_to_string(labels[greatest(1, len(labels) - size):], '.')
        WHEN regexp_full_match(host, '\d+\.\d+\.\d+\.\d+') THEN host
        ELSE labels[-1]
    END AS domain
FROM hosts LEFT JOIN matches USING (host)
