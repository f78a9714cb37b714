-- Every answer with its verdict, and its body as JSON if that is a complete object.
SELECT *,
    CASE
        WHEN len(list_distinct(json_keys(content))) >= 2 THEN 'accepted'
        WHEN content IS NOT NULL THEN 'too_few_keys'
        WHEN regexp_matches(body, '\S') THEN 'malformed'
        ELSE 'empty'
    END AS verdict
FROM (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS content
    FROM raw_answers
)
