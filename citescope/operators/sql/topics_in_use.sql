-- Each market's active topics, or its disabled ones where none is active.
SELECT market, topic, status
FROM (
    SELECT DISTINCT market, name AS topic, coalesce(status, 'active') AS status
    FROM topic_catalog
    WHERE trim(name, $ws) <> ''
)
WHERE status IN ('active', 'disabled')
QUALIFY status = min(status) OVER (PARTITION BY market)
