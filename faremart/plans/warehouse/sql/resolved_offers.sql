-- The offer fact of a first load, showing what its keys point to; searches are not looked up.
WITH airports AS (SELECT airport_id FROM $first_load_airports WHERE is_current)
SELECT search_id, departure_token,
    (SELECT airport_id FROM airports WHERE airport_id = origin_airport_id) AS origin_id,
    (SELECT airport_id FROM airports WHERE airport_id = dest_airport_id) AS dest_id,
    (SELECT name FROM $airline_spellings WHERE upper(name) = upper(i.airline_name)) AS airline_name,
    (SELECT name FROM $cabin_spellings WHERE upper(name) = upper(i.cabin_name)) AS cabin_name,
    strftime(origin_departure_ts, '%Y%m%d')::INTEGER AS departure_date_key,
    strftime(dest_arrival_ts, '%Y%m%d')::INTEGER AS arrival_date_key,
    strftime(origin_departure_ts, '%H%M%S')::INTEGER AS departure_time_key,
    strftime(dest_arrival_ts, '%H%M%S')::INTEGER AS arrival_time_key,
    total_itinerary_duration, stops_count, price_eur::DECIMAL(18, 2) AS price_eur,
    itinerary_price_raw, flight_type, trip_type, offer_created_ts
FROM $stg_itineraries AS i
