SELECT airport_id, count(*) AS layovers, count(DISTINCT city) AS destinations,
    avg(wait) AS avg_minutes, list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_minutes,
    list(wait ORDER BY wait)[(9 * count(wait) + 9) // 10] AS p90_minutes,
    count(*) FILTER (overnight) / count(*) AS overnight_share
FROM (
    SELECT max(layover_airport_id) AS airport_id, max(arrival_city) AS city,
        max(layover_duration) AS wait, max(is_overnight) AS overnight
    FROM layovers WHERE search_id IS NOT NULL AND departure_token IS NOT NULL
    GROUP BY search_id, departure_token, layover_number
)
WHERE airport_id IS NOT NULL
GROUP BY airport_id
