SELECT search_id, departure_token, leg_number, upper(max(airline)) AS airline,
    upper(max(airplane_type)) AS airplane_type, flatten(list(extensions)) AS entries,
    max(COLUMNS(['flight_duration', 'often_delayed', 'legroom']))
FROM flights
WHERE search_id IS NOT NULL AND departure_token IS NOT NULL
GROUP BY search_id, departure_token, leg_number
