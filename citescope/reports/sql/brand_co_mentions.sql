-- The brands that answers name together.
-- uses: answer_brands
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY market, brand) AS named FROM answer_brands)
SELECT a.market, a.brand AS brand_a, b.brand AS brand_b, count(*) AS together,
    count(*) FILTER (a.place < b.place) AS a_first, count(*) / (min(a.named + b.named) - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.seq = b.seq AND a.brand < b.brand
GROUP BY ALL
HAVING count(*) >= 2
