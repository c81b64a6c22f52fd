SELECT fuel_type, date, count(*) AS observations, min(price) AS min_price,
    quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.9) AS p90,
    max(price) AS max_price, stddev_samp(price) AS stddev_price
FROM priced GROUP BY fuel_type, date
