-- The keys of new rows are open, here and in the other merges.
WITH offers AS $stg_itineraries,
origins AS (
    SELECT origin_airport_id AS id, max(origin_airport_name) AS name
    FROM offers WHERE id IS NOT NULL GROUP BY id
),
destinations AS (
    SELECT dest_airport_id AS id, max(dest_airport_name) AS name
    FROM offers WHERE id IS NOT NULL GROUP BY id
),
after_origins AS (
    SELECT airport_key AS stored_key, airport_id, airport_name, effective_ts, end_ts,
        is_current AS was_open,
        is_current AND (id IS NULL OR coalesce(name, '') = coalesce(airport_name, '')) AS open
    FROM stored_airports LEFT JOIN origins ON id = airport_id
    UNION ALL
    SELECT NULL, id, name, TIMESTAMP '2025-10-15 06:00:00', NULL, true, true
    FROM origins WHERE id NOT IN (SELECT airport_id FROM stored_airports WHERE is_current)
),
after_destinations AS (
    SELECT a.* REPLACE (
        open AND (id IS NULL OR coalesce(name, '') = coalesce(airport_name, '')) AS open)
    FROM after_origins AS a LEFT JOIN destinations ON id = airport_id
    UNION ALL
    SELECT NULL, id, name, TIMESTAMP '2025-10-15 06:00:00', NULL, true, true
    FROM destinations WHERE id NOT IN (SELECT airport_id FROM after_origins WHERE open)
)
SELECT stored_key, airport_id, airport_name, effective_ts,
    if(was_open AND NOT open, TIMESTAMP '2025-10-15 06:00:00', end_ts) AS end_ts,
    open AS is_current
FROM after_destinations
