-- The stored score lines that the typed table can hold.
-- uses: keyed_scores
SELECT *, [try_cast(numeral AS DECIMAL(38, 16)) FOR numeral IN numerals] AS metrics
FROM keyed_scores
WHERE NOT unmapped AND date IS NOT NULL AND list_count(metrics) = list_count(cells)
    AND greatest(0, length(country), length(region), length(topic), length(platform), length(asset)) <= 200
