WITH names AS (
    SELECT 'dim_airline' AS dimension, airline AS name FROM flights
    UNION ALL SELECT 'dim_aircraft', airplane_type FROM flights
    UNION ALL SELECT 'dim_cabin', travel_class FROM flights
)
SELECT dimension, name,
    first_value(name) OVER (
        PARTITION BY dimension, upper(trim(regexp_replace(name, ' +', ' ', 'g'), ' '))
        ORDER BY legs DESC, name
    ) AS usual_name,
    legs
FROM (SELECT dimension, name, count(*) AS legs FROM names WHERE name IS NOT NULL GROUP BY ALL)
QUALIFY upper(name) != upper(usual_name)
