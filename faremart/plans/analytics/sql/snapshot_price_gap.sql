SELECT dest_id, strftime(snapshot_ts, '%Y%m')::INTEGER AS snapshot_month, count(*) AS snapshots,
    count(DISTINCT (search_id, departure_token)) AS offers,
    avg(price_amount) AS avg_snapshot_price, avg(price_eur) AS avg_offer_price,
    avg((price_eur < price_amount)::INTEGER) AS cheaper_share
FROM $resolved_offers JOIN $stg_price_observations USING (search_id)
WHERE snapshot_ts IS NOT NULL AND price_amount IS NOT NULL AND price_eur IS NOT NULL
GROUP BY ALL
