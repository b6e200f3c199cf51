-- The author of every cited URL and site.
-- uses: all_citations, cited_pages
SELECT DISTINCT url, site, family, url_author AS author
FROM all_citations JOIN cited_pages ON page_url = url AND page_hostname = coalesce(hostname, '')
WHERE trim(url, $ws) <> ''
