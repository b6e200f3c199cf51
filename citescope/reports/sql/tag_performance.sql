-- Answers, citations and the client's mention rate per tag and week.
-- uses: dated_answers, all_citations
SELECT market, tag, week, count(*) AS answers, count(DISTINCT nullif(trim(prompt, $ws), '')) AS prompts,
    coalesce(sum(cited), 0)::BIGINT AS citations, avg(owned::INTEGER) AS owned_rate
FROM dated_answers
LEFT JOIN (SELECT seq, count(*) AS cited FROM all_citations GROUP BY seq) USING (seq)
LEFT JOIN (
    SELECT DISTINCT seq, lower(trim(entry, $ws)) AS tag
    FROM (SELECT seq, unnest(tags) AS entry FROM dated_answers)
    WHERE tag <> ''
) USING (seq)
WHERE in_market
GROUP BY ALL
