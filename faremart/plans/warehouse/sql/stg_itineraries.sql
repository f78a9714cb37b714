SELECT search_id, departure_token, trip_type, flight_type, total_itinerary_duration, price_eur,
    itinerary_price_raw, stops_count,
    head.departure_airport_id AS origin_airport_id,
    head.departure_airport_name AS origin_airport_name,
    head.departure_datetime AS origin_departure_ts,
    tail.arrival_airport_id AS dest_airport_id,
    tail.arrival_airport_name AS dest_airport_name,
    tail.arrival_datetime AS dest_arrival_ts,
    head.airline AS airline_name, head.travel_class AS cabin_name, offer_created_ts
FROM (
    SELECT search_id, departure_token, count(*) - 1 AS stops_count,
        max(COLUMNS(['trip_type', 'flight_type', 'total_itinerary_duration'])),
        max(price_euros) AS price_eur, max(itinerary_price) AS itinerary_price_raw,
        max(search_timestamp) AS offer_created_ts,
        first(leg ORDER BY leg_number, departure_datetime, departure_airport_id,
            departure_airport_name, airline, travel_class) AS head,
        last(leg ORDER BY leg_number, arrival_datetime, arrival_airport_id,
            arrival_airport_name) AS tail
    FROM flights AS leg
    GROUP BY search_id, departure_token
)
