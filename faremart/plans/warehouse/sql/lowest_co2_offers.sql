SELECT search_id, departure_token, airline_name, price_eur,
    total_itinerary_duration AS duration_min,
    (
        SELECT coalesce(sum(carbon_emissions), 0)::BIGINT FROM flights AS f
        WHERE f.search_id = o.search_id AND f.departure_token = o.departure_token
    ) AS total_co2
FROM $resolved_offers AS o
WHERE search_id IS NOT NULL AND departure_token IS NOT NULL AND departure_date_key // 100 = 202510
ORDER BY total_co2, price_eur NULLS LAST, search_id, departure_token
LIMIT 20
