SELECT date,
    max(mean) FILTER (fuel_type = 'Gazole') AS gazole,
    max(mean) FILTER (fuel_type = 'SP95') AS sp95,
    max(mean) FILTER (fuel_type = 'Éthanol') AS ethanol,
    max(mean) FILTER (fuel_type = 'GPL') AS gpl,
    max(mean) FILTER (fuel_type = 'E10') AS e10,
    max(mean) FILTER (fuel_type = 'SP98') AS sp98
FROM (
    SELECT fuel_type, date, round_even(sum(nanos) / (count(nanos) * 1e6), 0) / 1000 AS mean
    FROM priced WHERE fuel_type IN ('Gazole', 'SP95', 'Éthanol', 'GPL', 'E10', 'SP98') GROUP BY fuel_type, date
)
GROUP BY date
