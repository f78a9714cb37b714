SELECT aircraft_key AS stored_key, aircraft_type FROM stored_aircraft
UNION ALL
SELECT NULL, name
FROM $aircraft_spellings ANTI JOIN stored_aircraft ON upper(aircraft_type) = upper(name)
