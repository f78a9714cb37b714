-- Looked-up keys can't be orphans, so they only count as present (0) or null.
WITH used_keys AS (
    FROM (
        SELECT 'fact_itinerary_offer' AS table_name, COLUMNS('_(date|time)_key'),
            0 * length(origin_id) AS departure_airport_key,
            0 * length(dest_id) AS arrival_airport_key, 0 * length(airline_name) AS airline_key,
            0 * length(cabin_name) AS cabin_key, if(search_known, 0, NULL) AS search_key
        FROM $fact_itinerary_offer
    ) UNPIVOT INCLUDE NULLS (used FOR key_column IN (COLUMNS('_key')))
    UNION ALL
    FROM (
        SELECT 'fact_flight_leg' AS table_name, COLUMNS('_(date|time)_key'),
            0 * length(departure_airport_id) AS departure_airport_key,
            0 * length(arrival_airport_id) AS arrival_airport_key,
            0 * length(airline_name) AS airline_key, 0 * length(cabin_name) AS cabin_key,
            0 * length(aircraft_type) AS aircraft_key
        FROM $fact_flight_leg
    ) UNPIVOT INCLUDE NULLS (used FOR key_column IN (COLUMNS('_key')))
    UNION ALL
    SELECT 'bridge_itinerary_layover', 'layover_airport_key', 0 * length(layover_airport_id)
    FROM $bridge_itinerary_layover
    UNION ALL
    FROM (SELECT 'fact_price_snapshot' AS table_name, COLUMNS('_key') FROM $fact_price_snapshot)
    UNPIVOT INCLUDE NULLS (used FOR key_column IN (COLUMNS('_key')))
)
SELECT table_name, key_column, count(*) AS row_count, count(*) - count(used) AS null_keys,
    count(*) FILTER (
        key_column LIKE '%date_key' AND used NOT BETWEEN 20230101 AND 20271231
        OR key_column LIKE '%time_key' AND used % 100 <> 0
    ) AS orphan_keys
FROM used_keys
GROUP BY ALL
