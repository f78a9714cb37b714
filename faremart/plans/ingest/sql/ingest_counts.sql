WITH legs AS $flatten_flights, waits AS $flatten_layovers, answers AS $judged_answers
SELECT 'documents' AS metric, count(*) AS row_count FROM answers WHERE verdict = 'accepted'
UNION ALL SELECT 'rejected', count(*) FROM answers WHERE verdict <> 'accepted'
UNION ALL SELECT 'search_metadata', count(*) FROM $flatten_search_metadata
UNION ALL SELECT 'search_parameters', count(*) FROM $flatten_search_parameters
UNION ALL SELECT 'price_history', count(*) FROM $flatten_price_history
UNION ALL SELECT 'best_flights', count(*) FROM legs WHERE flight_type = 'best'
UNION ALL SELECT 'other_flights', count(*) FROM legs WHERE flight_type = 'other'
UNION ALL SELECT 'total_flights', count(*) FROM legs
UNION ALL SELECT 'best_layovers', count(*) FROM waits WHERE flight_type = 'best'
UNION ALL SELECT 'other_layovers', count(*) FROM waits WHERE flight_type = 'other'
UNION ALL SELECT 'total_layovers', count(*) FROM waits
