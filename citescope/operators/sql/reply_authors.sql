-- The author that each lookup reply names, if any.
WITH replies AS (
    SELECT seq, kind, lookup_key, CASE WHEN json_valid(payload) THEN payload END AS body,
        CASE WHEN json_type(body, '$.author_url') = 'VARCHAR' THEN trim(body ->> '$.author_url', $ws) END AS url,
        CASE WHEN json_type(body, '$.author_name') = 'VARCHAR' THEN trim(body ->> '$.author_name', $ws) END AS name,
        CASE WHEN json_type(body, '$.owner_username') = 'VARCHAR' THEN trim(body ->> '$.owner_username', $ws) END
            AS owner,
        regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '')
            AS path
    FROM author_lookups
)
SELECT seq, kind, lookup_key,
    CASE kind
        WHEN 'video'
            THEN coalesce('@' || nullif(trim(regexp_extract(path, '^/*@([^/]*)', 1), $ws), ''), nullif(name, ''))
        WHEN 'photo' THEN '@' || nullif(ltrim(owner, '@'), '')
    END AS author
FROM replies
