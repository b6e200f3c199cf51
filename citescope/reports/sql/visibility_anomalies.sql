-- The figures that lie three or more deviations from their series' last 28 days.
-- uses: visibility_latest
SELECT market, country, topic, platform, asset, v.date, v.visibility, avg(h.visibility) AS baseline,
    (v.visibility - baseline) / nullif(stddev_samp(h.visibility), 0) AS z
FROM visibility_latest v JOIN visibility_latest h USING (market, country, topic, platform, asset)
WHERE h.date BETWEEN v.date - 28 AND v.date - 1
GROUP BY market, country, topic, platform, asset, v.date, v.visibility
HAVING count(h.visibility) >= 7 AND stddev_samp(h.visibility) > 1e-9 AND round(abs(z), 6) >= 3
