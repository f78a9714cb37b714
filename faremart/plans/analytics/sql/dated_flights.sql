FROM (
    SELECT DISTINCT flight_number, departure_airport_id AS origin,
        arrival_airport_id AS destination, departure_datetime AS departure,
        arrival_datetime AS arrival
    FROM flights
)
WHERE COLUMNS(*) IS NOT NULL
