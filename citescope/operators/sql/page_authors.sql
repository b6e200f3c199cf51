-- The cited pages with the author that a lookup found.
-- uses: cited_pages, lookup_replies_parse
SELECT p.*, r.author AS found_author
FROM cited_pages p LEFT JOIN lookup_replies_parse r ON r.kind = p.family AND r.lookup_key = p.lookup_key
