WITH RECURSIVE visited AS (
    SELECT fetch_id, fetched_at, '$' AS path, content AS node FROM $search_documents
    UNION ALL
    SELECT fetch_id, fetched_at,
        visited.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM visited, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(node)), 'null')
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT fetch_id) AS documents,
    min(fetched_at) AS first_fetched_at
FROM visited
WHERE path <> '$'
GROUP BY 1, 2
