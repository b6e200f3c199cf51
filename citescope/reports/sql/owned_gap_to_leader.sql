-- The owned brand beside its strongest rival.
-- uses: brand_figures, owned_names
WITH recent AS (
    SELECT f.*, o.brand IS NOT NULL AS owned
    FROM brand_figures f LEFT JOIN owned_names o ON o.market = f.market AND o.brand = f.brand
    WHERE date >= DATE '2026-10-11' AND f.market IN (SELECT market FROM markets)
), arenas AS (
    SELECT market, country, topic, platform, count(*) AS slices, avg(best) AS owned_visibility
    FROM (
        SELECT market, country, topic, platform, date, coalesce(max(figure) FILTER (owned), 0) AS best
        FROM recent GROUP BY ALL
    )
    GROUP BY ALL
), rivals AS (
    SELECT market, country, topic, platform, brand, sum(figure) AS total FROM recent WHERE NOT owned GROUP BY ALL
)
SELECT arenas.*, brand AS rival, total / slices AS rival_visibility
FROM arenas LEFT JOIN rivals USING (market, country, topic, platform)
QUALIFY row_number() OVER (
    PARTITION BY market, country, topic, platform ORDER BY round(total / slices, 9) DESC, brand
) = 1
