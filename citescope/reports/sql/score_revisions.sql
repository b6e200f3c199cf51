-- How late each key's final figure came, and whether it had changed.
-- uses: visibility_versions
SELECT market, (timezone('America/Toronto', timezone('UTC', pulled))::DATE - date)::INTEGER AS lag_days,
    count(*) AS score_keys, count(*) FILTER (records > 1) AS repeated_keys,
    count(*) FILTER (earliest IS DISTINCT FROM latest) AS changed_keys,
    max(abs(latest - earliest)) FILTER (earliest <> latest) AS largest_change
FROM (
    SELECT market, date, count(*) AS records, last(pulled_at ORDER BY seq) AS pulled,
        first(visibility ORDER BY seq) AS earliest, last(visibility ORDER BY seq) AS latest
    FROM visibility_versions
    GROUP BY market, date, country, topic, platform, asset
)
GROUP BY ALL
