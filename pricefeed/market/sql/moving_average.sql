WITH days AS (SELECT fuel_type, date, avg(nanos) / 1e9 AS mean_price FROM priced GROUP BY fuel_type, date)
SELECT d.fuel_type, d.date, d.mean_price,
    avg(e.mean_price) FILTER (e.date > d.date - 7) AS mean_7d, avg(e.mean_price) AS mean_30d,
    d.mean_price / nullif(max(e.mean_price) FILTER (e.date = d.date - 1), 0) AS day_ratio
FROM days d JOIN days e ON e.fuel_type = d.fuel_type AND e.date BETWEEN d.date - 29 AND d.date
GROUP BY d.fuel_type, d.date, d.mean_price
