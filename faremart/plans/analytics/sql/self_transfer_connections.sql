WITH dated AS $dated_flights
SELECT a.origin, a.destination AS hub, b.destination, count(*) AS connections,
    count(DISTINCT a.departure::DATE) AS travel_days,
    min(date_sub('minute', a.arrival, b.departure)) AS shortest_wait_minutes
FROM dated AS a JOIN dated AS b ON b.origin = a.destination
WHERE b.departure BETWEEN a.arrival + INTERVAL 60 MINUTE AND a.arrival + INTERVAL 360 MINUTE
    AND a.origin <> b.destination
GROUP BY ALL
