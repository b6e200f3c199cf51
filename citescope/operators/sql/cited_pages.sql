-- For every URL and hostname, null counting as empty: the site, its family, the URL's author and the lookup key.
-- uses: all_citations, answers_flatten, split_urls, photo_paths
WITH sites AS (
    SELECT c.url, c.hostname, u.segments AS s, u.v_param, p.shortcode, p.username,
        nullif(regexp_replace(coalesce(nullif(lower(trim(hostname, $ws)), ''), u.host), '^www\.', ''), '') AS site,
        CASE
            WHEN site = 'forum.example' OR site LIKE '%.forum.example' THEN 'forum'
            WHEN site IN ('video.example', 'vid.example') OR site LIKE '%.video.example' THEN 'video'
            WHEN site = 'photo.example' OR site LIKE '%.photo.example' THEN 'photo'
            ELSE 'other'
        END AS family
    FROM (
        SELECT DISTINCT coalesce(url, '') AS url, coalesce(hostname, '') AS hostname
        FROM (
            SELECT url, hostname FROM all_citations
            UNION SELECT url, hostname FROM answers_flatten
            UNION SELECT url, hostname FROM stored_citations
        )
    ) c
    LEFT JOIN split_urls u USING (url)
    LEFT JOIN photo_paths p USING (url)
)
SELECT url AS page_url, hostname AS page_hostname, site, family,
    CASE
        WHEN family = 'forum' AND lower(s[1]) = 'r' THEN 'r/' || nullif(trim(s[2], $ws), '')
        WHEN family = 'photo' THEN '@' || nullif(ltrim(trim(username, $ws), '@'), '')
        WHEN family <> 'video' OR site = 'vid.example' THEN NULL
        WHEN starts_with(s[1], '@') THEN '@' || nullif(trim(s[1][2:], $ws), '')
        WHEN s[1] IN ('c', 'user') THEN '@' || nullif(trim(s[2], $ws), '')
        WHEN s[1] = 'channel' THEN nullif(trim(s[2], $ws), '')
    END AS url_author,
    CASE family
        WHEN 'photo' THEN shortcode
        WHEN 'video' THEN coalesce(
            CASE WHEN site = 'vid.example' THEN s[1] END,
            v_param,
            CASE WHEN lower(s[1]) IN ('watch', 'shorts', 'embed', 'live', 'v') THEN s[2] END
        )
    END AS lookup_key
FROM sites
