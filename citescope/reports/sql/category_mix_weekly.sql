-- Each platform's weekly citations per category.
-- uses: answers_flatten, citation_categories
SELECT *, citations / sum(citations) OVER (PARTITION BY market, week, platform) AS share
FROM (
    SELECT market, date_trunc('week', date)::DATE AS week, nullif(lower(trim(platform, $ws)), '') AS platform,
        category, count(*) AS citations, count(*) FILTER (decided_by IN ('list', 'owned')) AS overridden
    FROM answers_flatten JOIN citation_categories USING (seq, place)
    WHERE date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
