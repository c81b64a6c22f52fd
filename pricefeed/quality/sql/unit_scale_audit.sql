SELECT fuel_type, date, count(*) AS observations,
    count(*) FILTER (is_large) AS too_large, count(*) FILTER (is_small) AS too_small, avg(price) AS mean_price,
    avg(CASE WHEN is_large THEN price / 1000 WHEN is_small THEN price * 1000 ELSE price END) AS repaired_price
FROM (
    SELECT *, nanos BETWEEN 200000000000 AND 5000000000000 AS is_large, nanos BETWEEN 200000 AND 5000000 AS is_small
    FROM priced
)
GROUP BY fuel_type, date HAVING bool_or(is_large OR is_small)
