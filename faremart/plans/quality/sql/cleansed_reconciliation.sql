SELECT search_id,
    count(*) FILTER (kind = 'metadata') AS metadata_rows,
    count(*) FILTER (kind = 'parameter') AS parameter_rows,
    count(*) FILTER (kind = 'history') AS history_rows,
    count(*) FILTER (kind = 'leg') AS leg_rows,
    count(*) FILTER (kind = 'layover') AS layover_rows,
    count(*) FILTER (leg_number > 0) AS expected_layovers,
    count(DISTINCT ("date", "time")) AS runs,
    CASE
        WHEN metadata_rows = 0 OR metadata_rows <> parameter_rows
            OR layover_rows <> expected_layovers THEN 'mismatch'
        WHEN metadata_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM (
    SELECT search_id, "date", "time", 'leg' AS kind, leg_number FROM flights
    UNION ALL SELECT search_id, "date", "time", 'layover', NULL FROM layovers
    UNION ALL SELECT search_id, "date", "time", 'history', NULL FROM price_history
    UNION ALL SELECT search_id, "date", "time", 'parameter', NULL FROM search_parameters
    UNION ALL SELECT search_id, "date", "time", 'metadata', NULL FROM search_metadata
)
WHERE search_id IS NOT NULL
GROUP BY search_id
