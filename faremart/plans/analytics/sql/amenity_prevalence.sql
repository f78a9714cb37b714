SELECT airline, lower(trim(entry, ' ')) AS amenity,
    count(DISTINCT (search_id, departure_token, leg_number)) AS legs,
    legs / max(airline_legs) AS "share"
FROM (
    SELECT *, unnest(entries) AS entry
    FROM (SELECT *, count(*) OVER (PARTITION BY airline) AS airline_legs FROM $distinct_legs)
)
WHERE airline IS NOT NULL AND amenity <> ''
GROUP BY airline, amenity
