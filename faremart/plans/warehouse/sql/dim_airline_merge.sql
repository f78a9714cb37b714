SELECT airline_key AS stored_key, * EXCLUDE (airline_key) FROM stored_airlines
UNION ALL
SELECT NULL, name, TIMESTAMP '2025-10-15 06:00:00', NULL, true
FROM $airline_spellings
ANTI JOIN stored_airlines ON is_current AND upper(airline_name) = upper(name)
