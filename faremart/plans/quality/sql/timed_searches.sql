-- One row per search with a valid creation time.
SELECT search_id, min(try_strptime(created_at, '%Y-%m-%d %H:%M:%S UTC')) AS created,
    max(arrival_city) AS arrival_city, count(*) FILTER (status = 'Success') AS successes,
    max(total_time_taken) AS taken
FROM search_metadata
WHERE search_id IS NOT NULL
GROUP BY search_id
HAVING created IS NOT NULL
