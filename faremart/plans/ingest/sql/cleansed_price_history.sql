-- One row per history point, with its document's city.
SELECT search_id,
    try_cast((point -> 0)::TEXT AS BIGINT) AS "timestamp",
    try_cast((point -> 1)::TEXT AS BIGINT) AS price,
    CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
        THEN strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S')
    END AS date_time,
    arrival_city
FROM (
    SELECT search_id, arrival_city,
        unnest(json_extract(content, '$.price_insights.price_history[*]')) AS point
    FROM $search_documents
)
