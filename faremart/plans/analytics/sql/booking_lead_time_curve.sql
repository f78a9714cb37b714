SELECT destination, (lead_days // 7)::INTEGER AS lead_weeks, count(*) AS offers,
    avg(price) AS avg_price, avg(price / route_mean) AS price_index
FROM (
    SELECT *, departure::DATE - seen_ts::DATE AS lead_days,
        avg(price) OVER (PARTITION BY origin, destination) AS route_mean
    FROM $first_leg_offers
    WHERE origin IS NOT NULL AND price > 0 AND lead_days >= 0
)
GROUP BY ALL
