-- Every non-blank URL, read as one of the photo site.
-- uses: split_urls
WITH read AS (
    SELECT given.url, absolute.authority, absolute.rest, absolute.segments AS s,
        CASE
            WHEN lower(s[1]) IN ('p', 'reel', 'tv') AND len(s) >= 2 THEN 'post'
            WHEN lower(s[2]) IN ('p', 'reel', 'tv') AND len(s) >= 3 THEN 'post of account'
            WHEN lower(s[1]) NOT IN ('p', 'reel', 'tv', 'accounts', 'direct', 'explore', 'reels', 'stories')
                THEN 'profile'
            ELSE 'other'
        END AS form
    FROM split_urls given
    JOIN split_urls absolute
        ON absolute.url
            = CASE WHEN contains(given.url, '://') THEN given.url ELSE 'https://' || trim(given.url, $ws) END
    WHERE trim(given.url, $ws) <> ''
)
SELECT url,
    'https:' || CASE WHEN lower(authority) = '//photo.example' THEN '//www.photo.example' ELSE lower(authority) END
        || rest AS normalized_url,
    split_part(form, ' ', 1) AS url_type,
    CASE form WHEN 'post' THEN s[2] WHEN 'post of account' THEN s[3] END AS shortcode,
    CASE WHEN form IN ('post of account', 'profile') THEN s[1] END AS username
FROM read
