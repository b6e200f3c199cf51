-- The day of every date cell that has one.
SELECT cell, try_cast(head AS DATE) AS day
FROM (
    SELECT DISTINCT date AS cell, left(trim(date, $ws), 10) AS head
    FROM (
        SELECT date FROM answers
        UNION SELECT date FROM visibility_records
        UNION SELECT date FROM sentiment_records
        UNION SELECT date FROM stored_scores
        UNION SELECT date FROM stored_citations
    )
)
WHERE regexp_full_match(head, '\d{4}-\d{2}-\d{2}') AND head >= '0001'
