-- One row per leg, with its document's city.
SELECT search_id,
    offer ->> 'departure_token' AS departure_token,
    (place - 1)::INTEGER AS leg_number,
    leg ->> '$.departure_airport.name' AS departure_airport_name,
    leg ->> '$.departure_airport.id' AS departure_airport_id,
    leg ->> '$.arrival_airport.name' AS arrival_airport_name,
    leg ->> '$.arrival_airport.id' AS arrival_airport_id,
    try_cast((leg -> 'duration')::TEXT AS BIGINT) AS flight_duration,
    leg ->> 'airplane' AS airplane_type,
    leg ->> 'airline' AS airline,
    leg ->> 'airline_logo' AS airline_logo,
    leg ->> 'travel_class' AS travel_class,
    leg ->> 'flight_number' AS flight_number,
    leg ->> 'legroom' AS legroom,
    try_cast(leg -> 'extensions' AS TEXT[]) AS extensions,
    CASE (leg -> 'often_delayed_by_over_30_min')::TEXT
        WHEN 'true' THEN true WHEN 'false' THEN false
    END AS often_delayed,
    try_cast((offer -> 'total_duration')::TEXT AS BIGINT) AS total_itinerary_duration,
    try_cast((offer -> 'price')::TEXT AS BIGINT) AS itinerary_price,
    try_cast((carbon -> 'this_flight')::TEXT AS BIGINT) AS carbon_emissions,
    try_cast((carbon -> 'typical_for_this_route')::TEXT AS BIGINT) AS typical_carbon_emissions,
    try_cast((carbon -> 'difference_percent')::TEXT AS BIGINT) AS carbon_difference_percent,
    flight_type,
    offer ->> 'type' AS trip_type,
    try_cast(leg ->> '$.departure_airport.time' AS TIMESTAMP) AS departure_datetime,
    try_cast(leg ->> '$.arrival_airport.time' AS TIMESTAMP) AS arrival_datetime,
    try_cast(itinerary_price AS DECIMAL(10, 2)) AS price_euros,
    TIMESTAMP '2025-10-15 06:00:00' AS search_timestamp,
    year(departure_datetime)::INTEGER AS "year",
    month(departure_datetime)::INTEGER AS "month",
    arrival_city
FROM (SELECT *, offer -> 'carbon_emissions' AS carbon FROM $listed_itineraries),
    unnest(json_extract(offer, '$.flights[*]')) WITH ORDINALITY AS legs (leg, place)
