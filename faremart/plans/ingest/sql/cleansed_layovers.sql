-- One row per layover, with its document's city.
SELECT search_id,
    offer ->> 'departure_token' AS departure_token,
    (place - 1)::INTEGER AS layover_number,
    try_cast((wait -> 'duration')::TEXT AS BIGINT) AS layover_duration,
    wait ->> 'name' AS layover_airport_name,
    wait ->> 'id' AS layover_airport_id,
    if(count(flag) OVER (PARTITION BY fetch_id, flight_type) > 0, flag, false) AS is_overnight,
    flight_type,
    arrival_city
FROM (
    SELECT *,
        CASE (wait -> 'overnight')::TEXT WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM $listed_itineraries,
        unnest(json_extract(offer, '$.layovers[*]')) WITH ORDINALITY AS waits (wait, place)
)
