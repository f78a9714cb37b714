-- The fact's own key is open, here and in the other facts.
SELECT o.search_id, departure_token, s.search_id IS NOT NULL AS search_known,
    s.created_ts AS search_created_ts, o.* EXCLUDE (search_id, departure_token)
FROM $resolved_offers AS o LEFT JOIN $observed_searches AS s ON s.search_id = o.search_id
