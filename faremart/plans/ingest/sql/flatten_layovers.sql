SELECT * EXCLUDE (arrival_city) FROM $cleansed_layovers
