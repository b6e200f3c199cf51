-- Each citation's domain and category.
-- uses: answers_flatten, category_rules, key_labels
SELECT seq, place, domain, coalesce(listed_label, CASE WHEN owned THEN 'Owned' ELSE label END) AS category,
    CASE WHEN listed_label IS NOT NULL THEN 'list' WHEN owned THEN 'owned' ELSE 'provider' END AS decided_by
FROM answers_flatten f
JOIN category_rules r ON r.market = f.market AND r.hostname IS NOT DISTINCT FROM f.hostname AND stored_domain IS NULL
LEFT JOIN key_labels ON key = source_category
