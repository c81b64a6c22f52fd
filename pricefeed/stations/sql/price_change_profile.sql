SELECT fuel_type, CAST(isodow(updated_at) AS INTEGER) AS day_of_week, CAST(hour(updated_at) AS INTEGER) AS hour_of_day,
    count(*) FILTER (step > 0) AS rises, count(*) FILTER (step < 0) AS falls, count(*) FILTER (step = 0) AS unchanged,
    median(step / 1e9) FILTER (step > 0) AS median_rise, median(-step / 1e9) FILTER (step < 0) AS median_fall
FROM (SELECT *, nanos - lag(nanos) OVER (PARTITION BY station_id, fuel_type ORDER BY updated_at) AS step FROM quotes)
WHERE step IS NOT NULL GROUP BY ALL
