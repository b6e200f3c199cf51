-- Each topic's weekly leaderboard.
-- uses: brand_figures
WITH ranked AS (
    SELECT market, topic, week, brand, sum(figure) / slices AS visibility,
        (rank() OVER (PARTITION BY market, topic, week ORDER BY round(visibility, 9) DESC))::INTEGER AS rank
    FROM brand_figures
    JOIN (
        SELECT market, topic, week, count(DISTINCT (date, country, platform)) AS slices FROM brand_figures GROUP BY ALL
    ) USING (market, topic, week)
    GROUP BY market, topic, week, brand, slices
)
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS places_gained
FROM ranked r
LEFT JOIN ranked p ON p.market = r.market AND p.topic = r.topic AND p.brand = r.brand AND p.week = r.week - 7
