SELECT airline_name, avg(price_eur) AS avg_price_eur,
    avg(total_itinerary_duration) AS avg_duration_min
FROM $resolved_offers
WHERE airline_name IS NOT NULL
GROUP BY airline_name
ORDER BY avg_price_eur NULLS LAST
