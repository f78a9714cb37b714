SELECT try_strptime("date" || ' ' || "time", '%d-%m-%Y %H-%M') AS batch_ts, count(*) AS leg_rows,
    count(DISTINCT search_id) AS searches, min(price_euros) AS min_price
FROM flights
WHERE arrival_city = 'NSI' AND batch_ts::DATE BETWEEN '2025-07-15' AND '2025-09-15'
GROUP BY batch_ts
