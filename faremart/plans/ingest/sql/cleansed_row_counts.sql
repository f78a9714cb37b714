-- What one cleansing run over all answers writes, per table and city.
SELECT table_name, arrival_city, count(*) AS row_count, count(DISTINCT search_id) AS searches,
    sum((flight_type = 'best')::INT)::BIGINT AS best_rows,
    sum((flight_type = 'other')::INT)::BIGINT AS other_rows
FROM (
    SELECT 'search_metadata' AS table_name, arrival_city, search_id, NULL AS flight_type
    FROM (SELECT DISTINCT * FROM $cleansed_search_metadata)
    UNION ALL SELECT 'search_parameters', arrival_city, search_id, NULL
    FROM (SELECT DISTINCT * FROM $cleansed_search_parameters)
    UNION ALL SELECT 'price_history', arrival_city, search_id, NULL FROM $cleansed_price_history
    UNION ALL SELECT 'flights', arrival_city, search_id, flight_type FROM $cleansed_flights
    UNION ALL SELECT 'layovers', arrival_city, search_id, flight_type FROM $cleansed_layovers
)
GROUP BY table_name, arrival_city
