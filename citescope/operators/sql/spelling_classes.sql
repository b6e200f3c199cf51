-- How good each brand spelling is for display, 0 being best.
SELECT asset,
    CASE
        WHEN asset = '' THEN 4
        WHEN regexp_matches(asset, '^\p{Lu}') AND regexp_matches(asset[2:], '\p{Ll}')
            AND NOT regexp_matches(asset[2:], '\p{Lu}') THEN 0
        WHEN regexp_full_match(letters, '\p{Lu}+') THEN 2
        WHEN regexp_full_match(letters, '\p{Ll}+') THEN 3
        ELSE 1
    END AS class
FROM (
    SELECT asset, regexp_replace(asset, '\P{L}', '', 'g') AS letters
    FROM (
        SELECT asset FROM stored_scores
        UNION SELECT trim(asset, $ws) FROM stored_scores
        UNION SELECT v.asset.name FROM visibility_records v
        UNION SELECT unnest(tracked_assets).name FROM markets
        UNION SELECT trim(unnest(list_append(owned_aliases, owned_asset)), $ws) FROM markets
    )
)
