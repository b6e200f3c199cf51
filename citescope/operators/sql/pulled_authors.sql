-- The flattened citations with everything that is known about their authors.
-- uses: answers_flatten, page_authors
SELECT *
FROM answers_flatten JOIN page_authors ON page_url = coalesce(url, '') AND page_hostname = coalesce(hostname, '')
