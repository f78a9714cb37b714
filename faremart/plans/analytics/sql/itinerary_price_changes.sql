SELECT search_id, routing, seen_ts, price, lag(search_id) OVER earlier AS previous_search_id,
    lag(price) OVER earlier AS previous_price
FROM $search_routings
WHERE price IS NOT NULL
WINDOW earlier AS (PARTITION BY trip, routing ORDER BY seen_ts, search_id)
QUALIFY price <> previous_price
