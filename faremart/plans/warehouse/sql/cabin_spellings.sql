SELECT min(travel_class) AS name FROM flights
WHERE travel_class IS NOT NULL GROUP BY upper(travel_class)
