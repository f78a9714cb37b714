SELECT fetch_id,
    content ->> 'error' AS error,
    content ->> '$.price_insights.price_level' AS price_level,
    try_cast(content ->> '$.price_insights.typical_price_range[0]' AS BIGINT) AS typical_low,
    try_cast(content ->> '$.price_insights.typical_price_range[1]' AS BIGINT) AS typical_high,
    try_cast(content ->> '$.search_parameters.deep_search' AS BOOLEAN) AS deep_search,
    try_cast(content ->> '$.search_parameters.outbound_date' AS DATE) AS outbound_date,
    try_cast(content ->> '$.best_flights[0].price' AS DECIMAL(10, 2)) AS top_price,
    try_cast(content ->> '$.best_flights[0].flights[0].departure_airport.time' AS TIMESTAMP)
        AS top_departure,
    try_cast(content -> '$.best_flights[0].flights[0].extensions' AS TEXT[]) AS top_extensions
FROM $judged_answers
