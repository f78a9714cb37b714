-- The airport dimension after a load into an empty warehouse.
WITH stored_airports AS (
    SELECT 0 AS airport_key, '' AS airport_id, '' AS airport_name,
        NULL::TIMESTAMP AS effective_ts, NULL::TIMESTAMP AS end_ts, true AS is_current
    WHERE false
)
SELECT * FROM $dim_airport_merge
