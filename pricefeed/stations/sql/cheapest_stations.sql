SELECT left(cp, 2) AS area, fuel_type,
    CAST(row_number() OVER (PARTITION BY left(cp, 2), fuel_type ORDER BY nanos, station_id) AS INTEGER) AS place,
    station_id, ville, price, updated_at
FROM prices_on_display JOIN latest_snapshots USING (station_id)
WHERE regexp_full_match(cp, '\d{5}') QUALIFY place <= 3
