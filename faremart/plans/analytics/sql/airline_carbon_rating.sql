SELECT upper(airline) AS airline, count(*) AS offers, avg(co2) AS avg_co2,
    sum(co2) / sum(typical_co2) AS carbon_index,
    avg((co2 < typical_co2)::INTEGER) AS greener_share
FROM $first_leg_offers
WHERE airline IS NOT NULL AND co2 > 0 AND typical_co2 > 0
GROUP BY 1
