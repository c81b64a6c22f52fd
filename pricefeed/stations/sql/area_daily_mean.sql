SELECT CASE WHEN regexp_full_match(cp, '\d{5}') THEN left(cp, 2) ELSE 'unknown' END AS area,
    CASE pop WHEN 'A' THEN 'motorway' WHEN 'R' THEN 'other' ELSE 'unknown' END AS road,
    fuel_type, date, count(*) AS observations,
    round_even(sum(nanos) / (count(nanos) * 1e6), 0) / 1000 AS average_price
FROM priced p ASOF LEFT JOIN (SELECT DISTINCT station_id, file_date, cp, pop FROM station_snapshots) s
    ON p.station_id = s.station_id AND p.date >= s.file_date
GROUP BY ALL
