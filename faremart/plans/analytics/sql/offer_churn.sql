SELECT search_id, previous_search_id, len(list_intersect(listed, previous)) AS kept,
    len(listed) - kept AS added, len(previous) - kept AS removed
FROM (
    SELECT *, lag(search_id) OVER earlier AS previous_search_id,
        lag(listed) OVER earlier AS previous
    FROM (
        SELECT search_id, trip, seen_ts, list(routing) AS listed FROM $search_routings GROUP BY ALL
    )
    WINDOW earlier AS (PARTITION BY trip ORDER BY seen_ts, search_id)
)
WHERE previous_search_id IS NOT NULL
