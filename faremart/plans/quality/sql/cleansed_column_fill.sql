WITH marked AS (
    SELECT 'search_metadata' AS table_name, "date" AS run_day, COLUMNS(*) IS NULL AS '\0'
    FROM search_metadata
    UNION ALL BY NAME
    SELECT 'search_parameters' AS table_name, "date" AS run_day, COLUMNS(*) IS NULL AS '\0'
    FROM search_parameters
    UNION ALL BY NAME
    SELECT 'price_history' AS table_name, "date" AS run_day, COLUMNS(*) IS NULL AS '\0'
    FROM price_history
    UNION ALL BY NAME
    SELECT 'flights' AS table_name, "date" AS run_day, COLUMNS(*) IS NULL AS '\0' FROM flights
    UNION ALL BY NAME
    SELECT 'layovers' AS table_name, "date" AS run_day, COLUMNS(*) IS NULL AS '\0' FROM layovers
),
cells AS (
    UNPIVOT marked ON COLUMNS(* EXCLUDE (table_name, run_day, arrival_city, "date", "time"))
    INTO NAME column_name VALUE is_null
)
SELECT table_name, column_name,
    strftime(try_strptime(run_day, '%d-%m-%Y'), '%Y%m')::INTEGER AS run_month,
    count(*) AS row_count, count(*) FILTER (is_null) AS nulls, avg(is_null::INTEGER) AS null_share
FROM cells
GROUP BY ALL
