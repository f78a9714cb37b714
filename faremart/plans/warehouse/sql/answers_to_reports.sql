WITH flights AS $flatten_flights
SELECT * FROM $airline_price_duration ORDER BY avg_price_eur NULLS LAST
