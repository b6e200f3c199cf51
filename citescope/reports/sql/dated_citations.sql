-- The citations of the dated answers, with their site and their trimmed URL.
-- uses: dated_answers, all_citations, cited_pages
SELECT a.*, site, nullif(trim(url, $ws), '') AS url
FROM dated_answers a
JOIN all_citations USING (seq)
JOIN cited_pages ON page_url = coalesce(url, '') AND page_hostname = coalesce(hostname, '')
