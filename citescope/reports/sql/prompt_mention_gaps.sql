-- Per prompt and platform, the answers that name only rivals.
-- uses: dated_answers, answer_brands
WITH asked AS (
    SELECT seq, market, trim(prompt, $ws) AS prompt, trim(platform, $ws) AS platform, owned, gap
    FROM dated_answers
    WHERE in_market AND trim(prompt, $ws) <> '' AND trim(platform, $ws) <> ''
), rivals AS (
    SELECT market, prompt, platform, brand
    FROM asked JOIN answer_brands USING (seq, market)
    WHERE gap
    GROUP BY market, prompt, platform, brand
    QUALIFY row_number() OVER (PARTITION BY market, prompt, platform ORDER BY count(*) DESC, brand) = 1
)
SELECT market, prompt, platform, count(*) AS answers, count(*) FILTER (owned) AS owned_answers,
    count(*) FILTER (gap) AS gap_answers, min(brand) AS top_rival
FROM asked LEFT JOIN rivals USING (market, prompt, platform)
GROUP BY ALL
