WITH airports AS (SELECT airport_id AS id FROM $first_load_airports WHERE is_current)
SELECT search_id, departure_token, leg_number, flight_number,
    (SELECT name FROM $aircraft_spellings WHERE upper(name) = upper(f.airplane_type))
        AS aircraft_type,
    (SELECT name FROM $airline_spellings WHERE upper(name) = upper(f.airline)) AS airline_name,
    (SELECT id FROM airports WHERE id = f.departure_airport_id) AS departure_airport_id,
    (SELECT id FROM airports WHERE id = f.arrival_airport_id) AS arrival_airport_id,
    strftime(departure_datetime, '%Y%m%d')::INTEGER AS departure_date_key,
    strftime(arrival_datetime, '%Y%m%d')::INTEGER AS arrival_date_key,
    strftime(departure_datetime, '%H%M%S')::INTEGER AS departure_time_key,
    strftime(arrival_datetime, '%H%M%S')::INTEGER AS arrival_time_key,
    (SELECT name FROM $cabin_spellings WHERE upper(name) = upper(f.travel_class)) AS cabin_name,
    flight_duration, often_delayed, legroom, carbon_emissions, typical_carbon_emissions,
    carbon_difference_percent AS carbon_diff_percent
FROM flights AS f
WHERE search_id IS NOT NULL AND departure_token IS NOT NULL
