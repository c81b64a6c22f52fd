WITH reports AS (SELECT DISTINCT station_id, date FROM accepted WHERE station_id IS NOT NULL AND date <= '2022-06-30')
SELECT a.station_id, a.date + 1 AS silent_from, coalesce(b.date - 1, DATE '2022-06-30') AS silent_to,
    CAST(silent_to - a.date AS INTEGER) AS silent_days, b.date IS NULL AS ongoing
FROM reports a ASOF LEFT JOIN reports b ON a.station_id = b.station_id AND a.date < b.date
WHERE silent_days >= 14
