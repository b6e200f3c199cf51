-- Each brand's greatest visibility in each slice where it has a row.
-- uses: visibility_latest
SELECT market, date, date_trunc('week', date)::DATE AS week, country, topic, platform,
    lower(trim(asset, $ws)) AS brand, max(coalesce(visibility, 0)) AS figure
FROM visibility_latest
GROUP BY ALL
