SELECT min(airplane_type) AS name FROM flights
WHERE airplane_type IS NOT NULL GROUP BY upper(airplane_type)
