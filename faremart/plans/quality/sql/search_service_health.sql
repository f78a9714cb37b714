SELECT created::DATE AS search_date, count(*) AS searches,
    count(*) FILTER (successes = 0) AS failed,
    count(*) FILTER (cleansed IS NULL) AS without_flights,
    count(*) FILTER (cleansed > created + INTERVAL 1 HOUR) AS late,
    list(taken ORDER BY taken)[(count(taken) + 1) // 2] AS median_seconds,
    list(taken ORDER BY taken)[(95 * count(taken) + 99) // 100] AS p95_seconds
FROM $timed_searches
LEFT JOIN (SELECT search_id, min(search_timestamp) AS cleansed FROM flights GROUP BY ALL)
    USING (search_id)
GROUP BY search_date
