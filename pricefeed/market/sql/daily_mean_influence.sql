WITH stations AS (
    SELECT fuel_type, date, station_id, count(*) AS own_count, sum(nanos) AS own_sum,
        sum(count(*)) OVER day AS day_count, sum(sum(nanos)) OVER day AS day_sum
    FROM priced GROUP BY fuel_type, date, station_id
    WINDOW day AS (PARTITION BY fuel_type, date)
)
SELECT fuel_type, date, station_id, own_count AS station_observations, day_sum / day_count / 1e9 AS mean_price,
    (day_sum - own_sum) / (day_count - own_count) / 1e9 AS mean_without_station
FROM stations WHERE station_id IS NOT NULL AND own_count < day_count
QUALIFY row_number() OVER (
    PARTITION BY fuel_type, date
    ORDER BY abs(own_sum * day_count - day_sum * own_count) / (day_count - own_count) DESC, station_id
) = 1
