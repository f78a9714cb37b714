WITH lows AS (
    SELECT arrival_city, make_timestamp("timestamp" * 1000000)::DATE AS seen,
        min(price) AS low_price
    FROM price_history
    WHERE price > 0
        AND "timestamp" >= epoch(DATE '2023-01-01') AND "timestamp" < epoch(DATE '2028-01-01')
    GROUP BY ALL
),
calendar AS (
    SELECT arrival_city,
        unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS price_date
    FROM lows GROUP BY arrival_city
)
SELECT c.arrival_city, price_date, seen = price_date AS observed, low_price,
    avg(low_price) OVER (city ROWS 6 PRECEDING) AS avg_7d,
    low_price - lag(low_price, 7) OVER city AS change_7d,
    coalesce(low_price < min(low_price) OVER (
        city ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS record_low
FROM calendar AS c ASOF JOIN lows AS l ON l.arrival_city = c.arrival_city AND price_date >= seen
WINDOW city AS (PARTITION BY c.arrival_city ORDER BY price_date)
