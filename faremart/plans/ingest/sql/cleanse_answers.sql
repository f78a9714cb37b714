SELECT table_name, arrival_city, '15-10-2025' AS "date", '06-00' AS "time", row_count, searches
FROM $cleansed_row_counts
