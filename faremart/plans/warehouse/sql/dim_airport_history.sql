WITH sightings AS (
    SELECT departure_airport_id AS id, departure_airport_name AS name,
        search_timestamp::DATE AS seen
    FROM flights
    UNION ALL SELECT arrival_airport_id, arrival_airport_name, search_timestamp::DATE FROM flights
),
daily AS (
    SELECT id, seen, name FROM sightings WHERE id IS NOT NULL AND name IS NOT NULL
    GROUP BY id, seen, name
    QUALIFY row_number() OVER (PARTITION BY id, seen ORDER BY count(*) DESC, name) = 1
),
starts AS (
    SELECT * FROM daily QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY id ORDER BY seen)
)
SELECT id AS airport_id, (row_number() OVER later)::INTEGER AS version, name AS airport_name,
    seen AS valid_from, lead(seen) OVER later AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW later AS (PARTITION BY id ORDER BY seen)
