SELECT fuel_type, date, round_even(sum(nanos) / (count(nanos) * 1e6), 0) / 1000 AS average_price,
    count(*) AS observations
FROM accepted WHERE date = file_date GROUP BY fuel_type, date
