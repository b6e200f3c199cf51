-- Every two prompts whose cited pages have a Jaccard similarity of at least a quarter.
-- uses: dated_citations
WITH pages AS (
    SELECT *, count(*) OVER (PARTITION BY prompt) AS size
    FROM (SELECT DISTINCT lower(trim(prompt, $ws)) AS prompt, url FROM dated_citations)
    WHERE prompt <> '' AND url IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.prompt AS prompt_a, b.prompt AS prompt_b, count(*) AS shared,
    count(*) / (min(a.size + b.size) - count(*)) AS jaccard
FROM pages a JOIN pages b ON a.url = b.url AND a.prompt < b.prompt
GROUP BY 1, 2
HAVING jaccard >= 0.25
