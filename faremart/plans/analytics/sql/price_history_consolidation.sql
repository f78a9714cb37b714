SELECT departure_id, arrival_id, outbound_date, return_date,
    make_timestamp("timestamp" * 1000000)::DATE AS price_date,
    first(p.price ORDER BY "timestamp" DESC, last_point DESC, p.price) AS price,
    min(p.price) AS low_price, max(p.price) AS high_price, count(DISTINCT search_id) AS searches
FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY search_id) AS last_point
    FROM price_history
    WHERE price IS NOT NULL AND "timestamp" BETWEEN -62135596800 AND 253402300799
) AS p
JOIN $search_trips USING (search_id)
GROUP BY ALL
