-- Each market's 20 most cited authors per site family.
-- uses: pulled_authors
SELECT market, family,
    (row_number() OVER (PARTITION BY market, family ORDER BY citations DESC, author))::INTEGER AS rank,
    author, citations, urls
FROM (
    SELECT market, family, lower(trim(coalesce(url_author, found_author), $ws)) AS author,
        count(*) AS citations, count(DISTINCT url) AS urls
    FROM pulled_authors
    WHERE date IS NOT NULL AND author IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 20
