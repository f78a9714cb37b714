WITH cleansed AS (
    SELECT 'search_metadata' AS table_name, arrival_city, search_id, "date" FROM search_metadata
    UNION ALL SELECT 'search_parameters', arrival_city, search_id, "date" FROM search_parameters
    UNION ALL SELECT 'price_history', arrival_city, search_id, "date" FROM price_history
    UNION ALL SELECT 'flights', arrival_city, search_id, "date" FROM flights
    UNION ALL SELECT 'layovers', arrival_city, search_id, "date" FROM layovers
), dated AS (
    SELECT *,
        CASE WHEN regexp_full_match("date", '\d\d-\d\d-\d{4}') AND "date" NOT LIKE '%0000'
            THEN try_strptime("date", '%d-%m-%Y')::DATE END AS run_day,
        coalesce(run_day < DATE '2025-08-01', false) AS is_old
    FROM cleansed
), judged AS (
    SELECT *, if(search_id IS NULL, is_old, bool_and(is_old) OVER (PARTITION BY search_id)) AS expired
    FROM dated
)
SELECT if(expired, 'archive', 'zone') AS store, table_name, arrival_city, count(*) AS row_count,
    count(DISTINCT search_id) AS searches, min(run_day) AS first_day, max(run_day) AS last_day
FROM judged
GROUP BY ALL
