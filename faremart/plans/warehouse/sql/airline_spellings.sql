SELECT min(airline_name) AS name FROM $stg_itineraries
WHERE airline_name IS NOT NULL GROUP BY upper(airline_name)
