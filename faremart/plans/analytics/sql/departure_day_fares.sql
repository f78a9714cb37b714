WITH days AS (
    SELECT day::DATE AS full_date
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS calendar(day)
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
    isodow(full_date)::INTEGER AS day_of_week, strftime(full_date, '%a') AS day_name,
    day(full_date)::INTEGER AS day_of_month, week(full_date)::INTEGER AS week_of_year,
    month(full_date)::INTEGER AS month_num, strftime(full_date, '%b') AS month_name,
    quarter(full_date)::INTEGER AS quarter_num, year(full_date)::INTEGER AS year_num,
    isodow(full_date) > 5 AS is_weekend, count(origin_departure_ts) AS offers,
    avg(price_eur) AS avg_price, min(price_eur)::DECIMAL(18, 2) AS min_price
FROM days LEFT JOIN $stg_itineraries ON origin_departure_ts::DATE = full_date
GROUP BY full_date
