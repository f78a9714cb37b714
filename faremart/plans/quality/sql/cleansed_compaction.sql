SELECT search_id, departure_token, leg_number, flight_type, flight_number, itinerary_price,
    search_timestamp, arrival_city
FROM (SELECT DISTINCT * FROM flights)
QUALIFY search_id IS NULL OR search_timestamp = max(search_timestamp) OVER (PARTITION BY search_id)
