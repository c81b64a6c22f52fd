SELECT fuel_type, date,
    round_even(sum(early) / (count(early) * 1e6), 0) / 1000 AS first_price,
    round_even(sum(nanos) / (count(nanos) * 1e6), 0) / 1000 AS average_price,
    count(*) - count(early) AS added,
    CASE count(early) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'restated' END AS action
FROM (SELECT *, CASE WHEN received_at < TIMESTAMP '2022-03-01' THEN nanos END AS early FROM priced)
GROUP BY fuel_type, date
