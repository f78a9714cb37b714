SELECT search_id,
    coalesce(
        try_cast(written_time AS TIMESTAMP),
        CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp("timestamp" * 1000000) END
    ) AS snapshot_ts,
    try_cast(price AS DECIMAL(18, 2)) AS price_amount, source
FROM (
    SELECT search_id, "timestamp", price, date_time AS written_time, 'SEARCH_PARAMETERS' AS source
    FROM search_parameters
    UNION ALL SELECT search_id, "timestamp", price, NULL, 'PRICE_HISTORY' FROM price_history
)
