WITH in_force AS (
    SELECT * FROM (SELECT *, date + CAST(unnest(range(30)) AS INTEGER) AS evening FROM quotes)
    QUALIFY row_number() OVER (PARTITION BY station_id, fuel_type, evening ORDER BY updated_at DESC) = 1
)
SELECT fuel_type, evening AS date, count(*) AS stations,
    count(*) FILTER (in_force.date = evening) AS updated_stations, avg(price) AS mean_price
FROM in_force WHERE evening BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' GROUP BY fuel_type, evening
