SELECT 'dim_date' AS table_name, 1826::BIGINT AS row_count, NULL::BIGINT AS current_rows,
    NULL::DECIMAL(38, 2) AS control_total
UNION ALL SELECT 'dim_time', 1440, NULL, NULL
UNION ALL SELECT 'dim_airport', count(*), count(*) FILTER (is_current), NULL
FROM $first_load_airports
UNION ALL SELECT 'dim_airline', count(*), count(*), NULL FROM $airline_spellings
UNION ALL SELECT 'dim_aircraft', count(*), NULL, NULL FROM $aircraft_spellings
UNION ALL SELECT 'dim_cabin', count(*), NULL, NULL FROM $cabin_spellings
UNION ALL SELECT 'dim_search', count(*), NULL, NULL FROM $observed_searches
UNION ALL SELECT 'fact_itinerary_offer', count(*), NULL, sum(price_eur) FROM $stg_itineraries
UNION ALL SELECT 'fact_flight_leg', count(*), NULL, sum(flight_duration::DECIMAL(28, 2))
FROM $fact_flight_leg
UNION ALL SELECT 'bridge_itinerary_layover', count(*), NULL, sum(layover_duration::DECIMAL(28, 2))
FROM $bridge_itinerary_layover
UNION ALL SELECT 'fact_price_snapshot', count(*), NULL, sum(price_amount) FROM $fact_price_snapshot
