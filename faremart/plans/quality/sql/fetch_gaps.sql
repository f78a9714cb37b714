SELECT arrival_city, slot + INTERVAL 30 MINUTE AS gap_start,
    lead(slot) OVER (PARTITION BY arrival_city ORDER BY slot) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 30 AS missed_slots
FROM (
    SELECT DISTINCT arrival_city, time_bucket(INTERVAL 30 MINUTE, created) AS slot
    FROM $timed_searches
)
QUALIFY gap_end > gap_start
