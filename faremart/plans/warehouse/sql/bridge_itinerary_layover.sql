SELECT search_id, departure_token, layover_number AS layover_seq,
    a.airport_id AS layover_airport_id, a.airport_name AS layover_airport_name,
    layover_duration, is_overnight
FROM layovers AS l
SEMI JOIN flights USING (search_id, departure_token)
LEFT JOIN $first_load_airports AS a ON a.is_current AND a.airport_id = l.layover_airport_id
