-- The planned and the answered combinations of prompt, country and platform.
-- uses: dated_answers, prompts_export
WITH planned AS (
    SELECT DISTINCT market, lower(trim(prompt, $ws)) AS prompt, lower(trim(c, $ws)) AS country,
        lower(trim(p, $ws)) AS platform, true AS listed
    FROM prompts_export, unnest(string_split(regions, '|')) cs (c), unnest(string_split(platforms, '|')) ps (p)
), observed AS (
    SELECT market, lower(trim(prompt, $ws)) AS prompt, lower(trim(country, $ws)) AS country,
        lower(trim(platform, $ws)) AS platform, count(*) AS runs, count(DISTINCT date) AS dates, max(date) AS last_day
    FROM dated_answers WHERE in_market GROUP BY 1, 2, 3, 4
)
SELECT market, prompt, country, platform,
    CASE WHEN runs IS NULL THEN 'missing' WHEN listed THEN 'covered' ELSE 'unplanned' END AS status,
    coalesce(runs, 0) AS answers, coalesce(dates, 0) AS days, last_day
FROM planned FULL JOIN observed USING (market, prompt, country, platform)
WHERE prompt <> '' AND country <> '' AND platform <> ''
