-- Per topic, the sites cited mostly in answers that name only rivals.
-- uses: dated_citations, answer_brands
SELECT market, trim(topic, $ws) AS topic, site, count(DISTINCT seq) AS answers,
    count(DISTINCT seq) FILTER (owned) AS owned_answers, count(DISTINCT seq) FILTER (gap) AS gap_answers,
    count(DISTINCT brand) FILTER (gap) AS rivals
FROM dated_citations LEFT JOIN answer_brands USING (seq, market)
WHERE in_market AND trim(topic, $ws) <> '' AND site IS NOT NULL
GROUP BY 1, 2, 3
HAVING gap_answers >= 3 AND gap_answers > owned_answers
