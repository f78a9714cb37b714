WITH searches (object_name, search_id) AS (
    SELECT 'dim_search', search_id FROM $observed_searches
    UNION ALL SELECT 'fact_itinerary_offer', search_id FROM $stg_itineraries
    UNION ALL SELECT 'fact_flight_leg', search_id FROM $fact_flight_leg
    UNION ALL SELECT 'bridge_itinerary_layover', search_id FROM $bridge_itinerary_layover
    UNION ALL SELECT 'fact_price_snapshot', search_id FROM $fact_price_snapshot
),
counted AS (SELECT object_name, count(DISTINCT search_id) AS searches FROM searches GROUP BY ALL)
SELECT table_name AS object_name, row_count,
    CASE WHEN table_name = 'dim_search' OR table_name NOT LIKE 'dim%' THEN coalesce(searches, 0) END
        AS searches
FROM $warehouse_build LEFT JOIN counted ON counted.object_name = table_name
UNION ALL SELECT 'vw_stg_itineraries', count(*), count(DISTINCT search_id) FROM $stg_itineraries
UNION ALL SELECT 'vw_stg_flight_legs', count(*), count(DISTINCT search_id) FROM flights
UNION ALL SELECT 'vw_stg_layovers', count(*), count(DISTINCT search_id) FROM layovers
UNION ALL SELECT 'vw_stg_price_history', count(*), count(DISTINCT search_id) FROM price_history
UNION ALL
SELECT 'vw_stg_search_parameters', count(*), count(DISTINCT search_id) FROM search_parameters
