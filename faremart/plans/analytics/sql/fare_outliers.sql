SELECT search_id, departure_token, origin, destination, upper(cabin) AS cabin, price,
    quantile_disc(price, 0.5) OVER market AS median_price,
    CASE WHEN price * 3 < median_price THEN 'low' WHEN price > median_price * 3 THEN 'high' END
        AS kind
FROM $first_leg_offers
WHERE origin IS NOT NULL AND cabin IS NOT NULL AND price > 0
WINDOW market AS (PARTITION BY origin, destination, upper(cabin))
QUALIFY kind IS NOT NULL AND count(*) OVER market >= 20
