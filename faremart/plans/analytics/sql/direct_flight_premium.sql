WITH cheapest AS (
    FROM $first_leg_offers
    WHERE origin IS NOT NULL AND price > 0 AND duration_min > 0
    QUALIFY row_number() OVER (
        PARTITION BY search_id, origin, destination, stops = 0 ORDER BY price, duration_min) = 1
)
SELECT origin, destination, count(*) AS searches, avg(d.price) AS avg_direct_price,
    avg(c.price) AS avg_connecting_price,
    avg(c.duration_min - d.duration_min) AS avg_minutes_saved,
    count(*) FILTER (d.price < c.price) AS direct_cheaper
FROM cheapest AS d JOIN cheapest AS c USING (search_id, origin, destination)
WHERE d.stops = 0 AND c.stops > 0
GROUP BY origin, destination
