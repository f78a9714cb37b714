-- The accepted answers with their search id and the city that names their cleansed folder.
SELECT *,
    content ->> '$.search_metadata.id' AS search_id,
    coalesce(nullif(content ->> '$.search_parameters.arrival_id', ''), 'unknown') AS arrival_city
FROM $judged_answers
WHERE verdict = 'accepted'
