WITH minutes AS (SELECT n::INTEGER AS minute_of_day FROM range(1440) AS clock(n))
SELECT minute_of_day // 60 * 10000 + minute_of_day % 60 * 100 AS time_key,
    minute_of_day // 60 AS hour_num, minute_of_day % 60 AS minute_num, 0 AS second_num,
    minute_of_day, count(origin_departure_ts) AS offers, avg(price_eur) AS avg_price,
    min(price_eur)::DECIMAL(18, 2) AS min_price
FROM minutes
LEFT JOIN $stg_itineraries
    ON hour(origin_departure_ts) * 60 + minute(origin_departure_ts) = minute_of_day
GROUP BY minute_of_day
