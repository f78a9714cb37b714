WITH points AS (
    SELECT trip, "timestamp" AS history_epoch, min(price) AS history_price
    FROM price_history JOIN $search_trips USING (search_id)
    WHERE price > 0 AND "timestamp" IS NOT NULL
    GROUP BY ALL
),
offers AS (
    SELECT *, floor(epoch(seen_ts))::BIGINT AS seen
    FROM $first_leg_offers JOIN $search_trips USING (search_id)
    WHERE price > 0
)
SELECT search_id, departure_token, price, history_epoch, history_price,
    price::DOUBLE / history_price AS ratio
FROM offers ASOF LEFT JOIN points ON points.trip = offers.trip AND seen >= history_epoch
