SELECT search_id, departure_token,
    strftime(snapshot_ts, '%Y%m%d')::INTEGER AS snapshot_date_key,
    strftime(snapshot_ts, '%H%M%S')::INTEGER AS snapshot_time_key,
    price_amount, snapshot_ts, source
FROM (SELECT DISTINCT search_id, departure_token FROM flights)
JOIN $stg_price_observations USING (search_id)
