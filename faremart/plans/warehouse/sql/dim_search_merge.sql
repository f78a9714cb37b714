SELECT search_key AS stored_key, search_id,
    if(seen.search_id IS NULL, kept.created_ts, seen.created_ts) AS created_ts
FROM stored_searches AS kept FULL JOIN $observed_searches AS seen USING (search_id)
