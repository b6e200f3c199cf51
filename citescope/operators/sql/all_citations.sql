-- The citations of all answers, as given.
SELECT seq, place, false AS bare, detail.url, detail.hostname, detail.path, detail.citation_category
FROM (
    SELECT seq, unnest(citation_details) AS detail, generate_subscripts(citation_details, 1) AS place FROM answers
)
UNION ALL
SELECT seq, place, true, url, NULL, NULL, NULL
FROM (
    SELECT seq, unnest(citations) AS url, generate_subscripts(citations, 1) AS place
    FROM answers
    WHERE coalesce(len(citation_details), 0) = 0
)
WHERE url IS NOT NULL
