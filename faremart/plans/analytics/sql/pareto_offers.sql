WITH offers AS (
    SELECT search_id, departure_token, origin, destination, departure::DATE AS departure_date,
        price, duration_min, co2
    FROM $first_leg_offers
    WHERE origin IS NOT NULL AND departure IS NOT NULL AND price > 0 AND duration_min > 0
        AND co2 > 0
)
SELECT * FROM offers AS a
WHERE NOT EXISTS (
    FROM offers AS b
    WHERE b.origin = a.origin AND b.destination = a.destination
        AND b.departure_date = a.departure_date
        AND b.price <= a.price AND b.duration_min <= a.duration_min AND b.co2 <= a.co2
        AND (b.price < a.price OR b.duration_min < a.duration_min OR b.co2 < a.co2)
)
