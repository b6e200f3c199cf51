-- The domains whose category is left to the provider.
-- uses: answers_flatten, citation_categories
SELECT market, domain, count(*) AS citations, count(*) - count(category) AS uncategorized,
    count(DISTINCT category) AS categories, any_value(category ORDER BY alike DESC, category) AS usual_category,
    max(alike) / nullif(count(category), 0) AS agreement
FROM (
    SELECT market, domain, category, count(category) OVER (PARTITION BY market, domain, category) AS alike
    FROM answers_flatten JOIN citation_categories USING (seq, place)
    WHERE decided_by = 'provider' AND domain IS NOT NULL
)
GROUP BY market, domain
