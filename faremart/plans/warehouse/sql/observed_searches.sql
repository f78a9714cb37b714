SELECT search_id, min(snapshot_ts) AS created_ts FROM $stg_price_observations
WHERE search_id IS NOT NULL GROUP BY search_id
