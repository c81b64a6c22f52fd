WITH described AS (
    SELECT DISTINCT station_id, file_date, latitude, longitude, cp, pop,
        coalesce(list_sort(list_distinct(services)), []) AS services
    FROM station_snapshots
),
changed AS (
    SELECT * FROM described
    QUALIFY (latitude, longitude, cp, pop, services) IS DISTINCT FROM
        lag((latitude, longitude, cp, pop, services)) OVER (PARTITION BY station_id ORDER BY file_date)
)
SELECT station_id, CAST(row_number() OVER by_date AS INTEGER) AS version, file_date AS valid_from,
    lead(file_date) OVER by_date AS valid_to, latitude, longitude, cp, pop, services
FROM changed WINDOW by_date AS (PARTITION BY station_id ORDER BY file_date)
