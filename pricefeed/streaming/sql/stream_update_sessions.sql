WITH marked AS (
    SELECT *, updated_at > lag(updated_at) OVER (PARTITION BY station_id ORDER BY updated_at) + INTERVAL 30 MINUTE
        AS follows_pause
    FROM accepted WHERE station_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY station_id ORDER BY updated_at) AS pauses FROM marked
)
SELECT station_id, min(updated_at) AS session_start, max(updated_at) AS session_end,
    count(*) AS observations, count(DISTINCT fuel_type) AS fuels
FROM numbered GROUP BY station_id, pauses
