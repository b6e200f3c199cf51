-- Each market's active prompts, or its disabled ones where none is active.
-- uses: flat_prompts
SELECT * EXCLUDE (status)
FROM flat_prompts
WHERE status IN ('active', 'disabled') AND market IN (SELECT market FROM markets)
QUALIFY status = min(status) OVER (PARTITION BY market)
