SELECT search_id, departure_token, layover_number AS layover_seq, layover_duration,
    layover_airport_id, layover_airport_name, is_overnight
FROM layovers
