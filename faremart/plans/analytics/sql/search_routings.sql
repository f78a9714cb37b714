-- One row per search of a known trip and routing.
SELECT search_id, routing, trip, seen_ts, min(price) AS price
FROM (
    SELECT search_id, string_agg(flight, '>' ORDER BY leg_number) AS routing, min(price) AS price
    FROM (
        SELECT search_id, departure_token, leg_number, max(flight_number) AS flight,
            min(price_euros) FILTER (price_euros > 0) AS price
        FROM flights WHERE departure_token IS NOT NULL GROUP BY ALL
    )
    GROUP BY search_id, departure_token
    HAVING count(flight) = count(*)
)
JOIN $search_trips USING (search_id)
JOIN (SELECT search_id, min(search_timestamp) AS seen_ts FROM flights GROUP BY ALL)
    USING (search_id)
GROUP BY ALL
