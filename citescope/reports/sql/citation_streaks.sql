-- Each URL's cited days and its unbroken runs.
-- uses: dated_citations
SELECT market, url, sum(size)::BIGINT AS days, min(since) AS first_day, max(till) AS last_day, count(*) AS streaks,
    max(size) AS longest_streak, first(since ORDER BY size DESC, since) AS longest_from
FROM (
    SELECT market, url, count(*) AS size, min(date) AS since, max(date) AS till
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY market, url ORDER BY date))::INTEGER AS run
        FROM (SELECT DISTINCT market, url, date FROM dated_citations WHERE url IS NOT NULL)
    )
    GROUP BY market, url, run
)
GROUP BY market, url
