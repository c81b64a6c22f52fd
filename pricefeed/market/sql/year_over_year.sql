WITH months AS (
    SELECT station_id, fuel_type, CAST(date_trunc('month', date) AS DATE) AS month_start, avg(price) AS price
    FROM quotes GROUP BY ALL
)
SELECT m.fuel_type, m.month_start, count(*) AS stations, avg(m.price) AS mean_price,
    avg(b.price) AS mean_price_year_before, median(m.price / b.price) AS median_ratio
FROM months m JOIN months b
    ON b.station_id = m.station_id AND b.fuel_type = m.fuel_type AND b.month_start + INTERVAL 12 MONTH = m.month_start
GROUP BY m.fuel_type, m.month_start
