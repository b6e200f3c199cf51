-- The author of each lookup key.
-- uses: reply_authors
SELECT kind, lookup_key, any_value(author ORDER BY seq) AS author, count(*) AS replies
FROM reply_authors
GROUP BY kind, lookup_key
