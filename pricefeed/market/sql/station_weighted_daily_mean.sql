SELECT fuel_type, date, count(*) AS stations, sum(total) / sum(updates) AS update_mean,
    avg(total / updates) AS station_mean, max(updates) / sum(updates) AS top_station_share
FROM (
    SELECT fuel_type, date, sum(price) AS total, count(*) AS updates
    FROM priced WHERE station_id IS NOT NULL GROUP BY fuel_type, date, station_id
)
GROUP BY fuel_type, date
