WITH closes AS (
    SELECT station_id, fuel_type, CAST(date_trunc('week', date) AS DATE) AS week_start,
        arg_max(nanos, updated_at) AS nanos
    FROM quotes GROUP BY ALL
),
links AS (
    SELECT c.fuel_type, c.week_start, count(b.nanos) AS matched_stations,
        coalesce(geomean(c.nanos / b.nanos), 1) AS link
    FROM closes c LEFT JOIN closes b
        ON b.station_id = c.station_id AND b.fuel_type = c.fuel_type AND b.week_start = c.week_start - 7
        AND c.nanos <= 2 * b.nanos AND b.nanos <= 2 * c.nanos
    GROUP BY c.fuel_type, c.week_start
)
SELECT *, 100 * product(link) OVER (PARTITION BY fuel_type ORDER BY week_start) AS price_index FROM links
