-- The parts of every cited or stored URL, also with a scheme put in front.
-- uses: all_citations
WITH given AS (
    SELECT url FROM all_citations UNION SELECT url FROM stored_citations
), parts AS (
    SELECT url,
        regexp_extract(
            trim(url, $ws), '(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?((?://[^/?#]*)?)(([^?#]*)\??([^#]*).*)$',
            ['authority', 'rest', 'path', 'query']
        ) AS part
    FROM (SELECT url FROM given UNION SELECT 'https://' || trim(url, $ws) FROM given)
    WHERE url IS NOT NULL
), pieces AS (
    SELECT *, regexp_replace(part.path, ';[^/]*$', '') AS path,
        [pair[3:] FOR pair IN string_split(part.query, '&') IF starts_with(pair, 'v=') AND pair <> 'v='][1] AS v
    FROM parts
)
SELECT url, part.authority, part.rest,
    nullif(lower(split_part(split_part(part.authority[3:], '@', -1), ':', 1)), '') AS host,
    nullif(path, '') AS path,
    [piece FOR piece IN string_split(pieces.path, '/') IF piece <> ''] AS segments,
    CASE
        WHEN contains(regexp_replace(v, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN v
        ELSE try(url_decode(replace(v, '+', ' ')))
    END AS v_param
FROM pieces
