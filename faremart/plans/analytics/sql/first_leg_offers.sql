-- One row per identified itinerary, with the greatest values of its first leg's rows.
SELECT search_id, departure_token, max(departure_airport_id) AS origin,
    max(arrival_city) AS destination, max(departure_datetime) AS departure,
    max(search_timestamp) AS seen_ts, max(price_euros) AS price,
    max(total_itinerary_duration) AS duration_min, max(carbon_emissions) AS co2,
    max(airline) AS airline, max(travel_class) AS cabin, max(last_leg) AS stops,
    max(typical_carbon_emissions) AS typical_co2, bool_or(flight_type = 'best') AS is_best
FROM (
    SELECT *, max(leg_number) OVER (PARTITION BY search_id, departure_token) AS last_leg
    FROM flights
)
WHERE leg_number = 0 AND search_id IS NOT NULL AND departure_token IS NOT NULL
GROUP BY search_id, departure_token
