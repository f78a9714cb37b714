SELECT departure_id, arrival_id, outbound_date, return_date,
    count(DISTINCT search_id) AS searches, count(*) AS offers, min(price) AS min_price,
    quantile_disc(price, 0.5) AS median_price,
    first(search_id ORDER BY price, search_id) AS cheapest_search_id,
    first(airline ORDER BY price, search_id, departure_token) AS cheapest_airline
FROM $first_leg_offers JOIN $search_trips USING (search_id)
WHERE price > 0
GROUP BY ALL
