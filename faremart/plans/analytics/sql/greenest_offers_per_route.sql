SELECT origin, destination,
    (row_number() OVER (route ORDER BY co2, price, search_id, departure_token))::INTEGER
        AS "position",
    search_id, departure_token, co2, price,
    (price - min(price) OVER route)::DECIMAL(10, 2) AS extra_price,
    first_value(co2) OVER (route ORDER BY price, co2) - co2 AS co2_saved
FROM $first_leg_offers
WHERE origin IS NOT NULL AND price > 0 AND co2 > 0
WINDOW route AS (PARTITION BY origin, destination)
QUALIFY "position" <= 3
