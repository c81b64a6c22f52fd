WITH present AS (SELECT DISTINCT fuel_type, date FROM daily_prices WHERE NOT isnan(average_price))
SELECT a.fuel_type, a.date + 1 AS gap_from, b.date - 1 AS gap_to, CAST(b.date - a.date - 1 AS INTEGER) AS missing_days
FROM present a ASOF JOIN present b ON a.fuel_type = b.fuel_type AND a.date < b.date
WHERE b.date - a.date > 1
