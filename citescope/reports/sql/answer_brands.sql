-- Each dated answer's brands, with the place of their first mention among the non-blank ones.
-- uses: scanned_answers, owned_names
WITH named AS (
    SELECT seq, market, lower(trim(name, $ws)) AS brand, row_number() OVER (PARTITION BY seq ORDER BY entry) AS place
    FROM (
        SELECT seq, market, unnest(mentions) AS name, generate_subscripts(mentions, 1) AS entry
        FROM scanned_answers WHERE date IS NOT NULL
    )
    WHERE trim(name, $ws) <> ''
)
SELECT seq, n.market, n.brand, o.brand IS NOT NULL AS is_owned, min(place) AS place, count(*) AS times
FROM named n LEFT JOIN owned_names o ON o.market = n.market AND o.brand = n.brand
GROUP BY ALL
