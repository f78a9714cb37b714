SELECT origin, destination, departure_month,
    (row_number() OVER (
        PARTITION BY origin, destination, departure_month
        ORDER BY eur_per_min, stops, price, search_id, departure_token
    ))::INTEGER AS "position",
    search_id, departure_token, price, duration_min, stops, eur_per_min
FROM (
    SELECT *, strftime(departure, '%Y%m')::INTEGER AS departure_month,
        (0.01 * (((price * 200)::BIGINT + duration_min) // (2 * duration_min)))::DECIMAL(18, 2)
            AS eur_per_min
    FROM $first_leg_offers
    WHERE origin IS NOT NULL AND departure IS NOT NULL AND price > 0 AND duration_min > 0
)
QUALIFY "position" <= 3
