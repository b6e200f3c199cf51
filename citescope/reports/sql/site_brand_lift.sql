-- How much more often a brand is named when a site is cited.
-- uses: dated_answers, dated_citations, answer_brands
SELECT market, site, brand, count(*) AS together, site_answers, brand_answers,
    count(*) * min(asked) / (site_answers * brand_answers) AS lift
FROM (
    SELECT *, count(*) OVER (PARTITION BY market, site) AS site_answers
    FROM (SELECT DISTINCT seq, market, site FROM dated_citations WHERE site IS NOT NULL)
)
JOIN (SELECT *, count(*) OVER (PARTITION BY market, brand) AS brand_answers FROM answer_brands) USING (seq, market)
JOIN (SELECT market, count(*) AS asked FROM dated_answers GROUP BY market) USING (market)
GROUP BY market, site, brand, site_answers, brand_answers
HAVING count(*) >= 5
