SELECT flight_number, departure_airport_id AS origin, arrival_airport_id AS destination,
    count(*) AS estimated_rows
FROM flights
WHERE flight_number IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY estimated_rows * 2000 >= sum(count(*)) OVER ()
