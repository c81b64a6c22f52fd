SELECT grain, period_start, fuel_type, count(*) AS observations, count(DISTINCT station_id) AS stations,
    avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM (
    SELECT *, 'month' AS grain, CAST(date_trunc('month', date) AS DATE) AS period_start FROM priced
    UNION ALL SELECT *, 'year', CAST(date_trunc('year', date) AS DATE) FROM priced
    UNION ALL SELECT *, 'all', NULL FROM priced
)
GROUP BY grain, period_start, ROLLUP (fuel_type)
