SELECT * EXCLUDE (arrival_city) FROM $cleansed_price_history
