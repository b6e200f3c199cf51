-- Each brand's daily and seven-day mean figure per topic.
-- uses: brand_figures
WITH daily AS (
    SELECT market, topic, brand, date, sum(coalesce(figure, 0)) AS total, count(*) AS slices
    FROM (SELECT DISTINCT market, date, country, topic, platform FROM brand_figures)
    JOIN (SELECT DISTINCT market, topic, brand FROM brand_figures) USING (market, topic)
    LEFT JOIN brand_figures USING (market, date, country, topic, platform, brand)
    GROUP BY ALL
)
SELECT market, topic, brand, date, total / slices AS visibility,
    sum(total) OVER recent / sum(slices) OVER recent AS visibility_7d, (sum(slices) OVER recent)::BIGINT AS slices_7d
FROM daily
WINDOW recent AS (PARTITION BY market, topic, brand ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
