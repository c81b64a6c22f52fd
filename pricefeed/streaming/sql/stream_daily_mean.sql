SELECT fuel_type, date, round_even(sum(on_time) / (count(on_time) * 1e6), 0) / 1000 AS average_price,
    count(on_time) AS observations, count(*) - count(on_time) AS late_observations
FROM (SELECT *, CASE WHEN CAST(received_at AS DATE) - date <= 3 THEN nanos END AS on_time FROM priced)
GROUP BY fuel_type, date
