-- Each brand's daily figures, from the mentions.
-- uses: dated_answers, answer_brands
WITH sliced AS (
    SELECT seq, market, date, trim(country, $ws) AS country, trim(topic, $ws) AS topic,
        trim(platform, $ws) AS platform, brand, place, times
    FROM dated_answers LEFT JOIN answer_brands USING (seq, market)
), totals AS (
    SELECT market, date, country, topic, platform, count(DISTINCT seq) AS asked, sum(times) AS named
    FROM sliced WHERE country <> '' AND topic <> '' AND platform <> '' GROUP BY ALL
)
SELECT market, date, country, topic, platform, brand, count(*) AS answers, count(*) / min(asked) AS visibility,
    sum(times) / min(named) AS share_of_voice, avg(place) AS average_position
FROM sliced JOIN totals USING (market, date, country, topic, platform)
WHERE brand IS NOT NULL
GROUP BY ALL
