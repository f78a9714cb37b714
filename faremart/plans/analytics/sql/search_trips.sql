-- The trip of each search; `trip` is the same text for equal trips.
SELECT *, to_json([departure_id, arrival_id, outbound_date, return_date])::TEXT AS trip
FROM (
    SELECT search_id, max(COLUMNS(['departure_id', 'arrival_id', 'outbound_date', 'return_date']))
    FROM search_parameters WHERE search_id IS NOT NULL GROUP BY search_id
)
