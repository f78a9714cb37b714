SELECT grouping(dest_id, airline_name, cabin_name)::INTEGER AS grain, dest_id, airline_name,
    cabin_name, count(*) AS offers, count(DISTINCT search_id) AS searches,
    count(*) FILTER (stops_count = 0) AS direct_offers,
    min(price_eur) AS min_price, avg(price_eur) AS avg_price, max(price_eur) AS max_price
FROM $resolved_offers
GROUP BY CUBE (dest_id, airline_name, cabin_name)
HAVING count(*) > 0
