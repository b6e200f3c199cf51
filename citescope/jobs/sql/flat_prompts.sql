-- The visibility prompts of the catalog, with their lists joined.
SELECT market, coalesce(status, 'active') AS status, prompt, p.topic.name AS topic,
    nullif(array_to_string([e.name FOR e IN tags IF e.name <> ''], '|'), '') AS tags,
    nullif(array_to_string([e.name FOR e IN regions IF e.name <> ''], '|'), '') AS regions,
    nullif(array_to_string([e.name FOR e IN platforms IF e.name <> ''], '|'), '') AS platforms
FROM prompt_catalog p
WHERE analysis_type = 'visibility'
