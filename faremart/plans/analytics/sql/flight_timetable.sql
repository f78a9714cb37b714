SELECT flight_number, origin, destination, count(DISTINCT departure::DATE) AS days_seen,
    min(departure)::DATE AS first_date, max(departure)::DATE AS last_date,
    list_sort(list(DISTINCT isodow(departure)::INTEGER)) AS weekdays,
    first(clock ORDER BY uses DESC, clock) AS usual_departure,
    count(DISTINCT clock) AS departure_times
FROM (
    SELECT *, strftime(departure, '%H:%M') AS clock,
        count(*) OVER (PARTITION BY flight_number, origin, destination, clock) AS uses
    FROM $dated_flights
)
GROUP BY ALL
