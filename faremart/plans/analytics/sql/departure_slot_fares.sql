SELECT year(leaves)::INTEGER AS year_num, quarter(leaves)::INTEGER AS quarter_num,
    isodow(leaves)::INTEGER AS day_of_week, strftime(leaves, '%a') AS day_name,
    isodow(leaves) > 5 AS is_weekend, hour(leaves)::INTEGER AS hour_num, count(*) AS offers,
    avg(price_eur) AS avg_price, min(price_eur)::DECIMAL(18, 2) AS min_price
FROM (SELECT origin_departure_ts AS leaves, price_eur FROM $stg_itineraries)
WHERE year(leaves) BETWEEN 2023 AND 2027 AND second(leaves) = 0
GROUP BY ALL
