SELECT *, sum("share" * "share") OVER (PARTITION BY origin, destination) AS concentration
FROM (
    SELECT origin, destination, upper(airline) AS airline, count(*) AS offers,
        count(*) / max(route_offers) AS "share",
        count(DISTINCT search_id) FILTER (price = lowest) AS cheapest_searches
    FROM (
        SELECT *, count(*) OVER (PARTITION BY origin, destination) AS route_offers,
            min(price) OVER (PARTITION BY origin, destination, search_id) AS lowest
        FROM $first_leg_offers
        WHERE origin IS NOT NULL AND airline IS NOT NULL AND price > 0
    )
    GROUP BY ALL
)
