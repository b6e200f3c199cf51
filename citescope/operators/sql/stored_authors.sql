-- The stored citations with everything that is known about their authors.
-- uses: placed_citations, page_authors
SELECT *, coalesce(url_author, CASE WHEN trim(author, $ws) <> '' THEN author END) AS known_author
FROM placed_citations JOIN page_authors ON page_url = coalesce(url, '') AND page_hostname = coalesce(hostname, '')
