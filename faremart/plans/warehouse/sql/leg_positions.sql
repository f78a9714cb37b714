-- Legs with the same number may come in any order, so only their identity is stated.
SELECT search_id, departure_token, leg_number,
    row_number() OVER (itinerary ORDER BY leg_number) AS rn_asc,
    count(*) OVER itinerary + 1 - row_number() OVER (itinerary ORDER BY leg_number) AS rn_desc,
    count(*) OVER itinerary AS leg_cnt
FROM flights
WINDOW itinerary AS (PARTITION BY search_id, departure_token)
