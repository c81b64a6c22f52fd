WITH reports AS (
    SELECT DISTINCT station_id, CAST(date_trunc('month', file_date) AS DATE) AS month_start
    FROM price_updates WHERE station_id IS NOT NULL
),
compared AS (
    SELECT coalesce(now.month_start, CAST(before.month_start + INTERVAL 1 MONTH AS DATE)) AS month,
        now.station_id IS NOT NULL AS is_active, before.station_id IS NOT NULL AS was_active,
        now.month_start = min(now.month_start) OVER (PARTITION BY now.station_id) AS is_new
    FROM reports now FULL JOIN reports before
        ON now.station_id = before.station_id AND now.month_start = before.month_start + INTERVAL 1 MONTH
)
SELECT month AS month_start, count(*) FILTER (is_active) AS active, count(*) FILTER (is_new) AS joined,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned,
    count(*) FILTER (NOT is_active) AS dropped_out
FROM compared WHERE month <= (SELECT max(month_start) FROM reports) GROUP BY month
