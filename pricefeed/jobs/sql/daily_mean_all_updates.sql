SELECT fuel_type, date, round_even(sum(nanos) / (count(nanos) * 1e6), 0) / 1000 AS average_price,
    CAST(4 AS BIGINT) AS source_id,
    TIMESTAMP '2022-07-01 09:00:00' AS trigger_date_time,
    TIMESTAMP '2022-07-01 09:00:07' AS execution_date_time
FROM accepted GROUP BY fuel_type, date
