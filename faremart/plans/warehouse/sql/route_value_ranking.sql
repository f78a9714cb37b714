-- The quotient is rounded in whole numbers, because dividing decimals here gives a double.
SELECT airline_name, search_id, departure_token, price_eur,
    total_itinerary_duration AS duration_min,
    (sign(price_eur * duration_min) * 0.01 * (
        ((abs(price_eur) * 200)::BIGINT + abs(duration_min)) // nullif(2 * abs(duration_min), 0)
    ))::DECIMAL(18, 2) AS eur_per_min,
    stops_count
FROM $resolved_offers
WHERE origin_id = 'CDG' AND dest_id = 'NSI' AND airline_name IS NOT NULL
    AND departure_date_key // 100 = 202510
ORDER BY eur_per_min NULLS LAST, stops_count
