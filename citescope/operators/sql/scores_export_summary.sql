-- Each market's row counts after every stage of a score export.
-- uses: brand_selection, pulled_scores, filled_scores, scores_export
SELECT market,
    (SELECT count(*) FROM brand_selection r WHERE r.market = m.market) AS assets,
    (SELECT count(*) FROM pulled_scores r WHERE r.market = m.market) AS rows_pulled,
    (SELECT count(*) FROM filled_scores r WHERE r.market = m.market) AS rows_filled,
    (SELECT count(positive_sentiment) FROM filled_scores r WHERE r.market = m.market) AS rows_with_sentiment,
    (SELECT count(*) FROM scores_export r WHERE r.market = m.market) AS rows_published,
    (SELECT min(date) FROM scores_export r WHERE r.market = m.market) AS first_day,
    (SELECT max(date) FROM scores_export r WHERE r.market = m.market) AS last_day
FROM markets m
