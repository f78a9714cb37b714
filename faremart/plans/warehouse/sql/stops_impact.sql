SELECT legs - 1 AS stops_count, count(*) AS nb_itins, avg(price) AS avg_price,
    avg(duration) AS avg_duration
FROM (
    SELECT count(*) AS legs, max(price_euros) AS price, max(total_itinerary_duration) AS duration
    FROM flights GROUP BY search_id, departure_token
)
GROUP BY legs
ORDER BY legs
