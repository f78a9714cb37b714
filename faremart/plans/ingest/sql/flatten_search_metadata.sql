SELECT DISTINCT * EXCLUDE (arrival_city) FROM $cleansed_search_metadata
