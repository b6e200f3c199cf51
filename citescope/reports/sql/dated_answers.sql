-- The dated visibility answers, and whether each names the client, or only rivals.
-- uses: scanned_answers, answer_brands
SELECT a.*, date_trunc('week', date)::DATE AS week, market IN (SELECT market FROM markets) AS in_market,
    coalesce(any_owned, false) AS owned, coalesce(NOT any_owned, false) AS gap
FROM scanned_answers a
LEFT JOIN (SELECT seq, bool_or(is_owned) AS any_owned FROM answer_brands GROUP BY seq) USING (seq)
WHERE date IS NOT NULL
