SELECT search_id, departure_token, origin_id AS origin, dest_id AS dest, airline_name,
    total_itinerary_duration AS duration_min, price_eur
FROM $resolved_offers
WHERE stops_count = 0 AND departure_date_key // 100 = 202510
    AND origin_id IS NOT NULL AND dest_id IS NOT NULL
ORDER BY duration_min NULLS LAST, price_eur NULLS LAST
