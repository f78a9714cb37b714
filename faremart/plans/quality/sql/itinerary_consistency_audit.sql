WITH legs AS (
    SELECT search_id, departure_token, count(*) AS n, count(DISTINCT leg_number) AS numbers,
        count(flight_duration) AS timed, sum(flight_duration) AS length,
        max(total_itinerary_duration) AS total
    FROM flights GROUP BY ALL
),
waits AS (
    SELECT search_id, departure_token, count(*) AS n, count(DISTINCT layover_number) AS numbers,
        count(layover_duration) AS timed, sum(layover_duration) AS length
    FROM layovers GROUP BY ALL
),
breaks AS (
    SELECT DISTINCT search_id, departure_token, true AS broken
    FROM flights AS a JOIN flights AS b USING (search_id, departure_token)
    WHERE b.leg_number = a.leg_number + 1 AND a.arrival_airport_id <> b.departure_airport_id
),
judged AS (
    SELECT search_id, departure_token, l.n IS NULL AS no_legs,
        coalesce(l.n > l.numbers OR w.n > w.numbers, false) AS repeated,
        NOT no_legs AND NOT repeated AS testable,
        testable AND coalesce(w.n, 0) <> l.n - 1 AS layover_count,
        testable AND broken AS broken_chain,
        testable AND l.timed = l.n AND coalesce(w.timed = w.n, true)
            AND l.length + coalesce(w.length, 0) <> total AS duration_mismatch
    FROM legs AS l
    FULL JOIN waits AS w USING (search_id, departure_token)
    LEFT JOIN breaks USING (search_id, departure_token)
    WHERE search_id IS NOT NULL AND departure_token IS NOT NULL
)
SELECT search_id, departure_token, "rule"
FROM judged UNPIVOT (
    is_broken FOR "rule" IN (no_legs, repeated, layover_count, broken_chain, duration_mismatch))
WHERE is_broken
