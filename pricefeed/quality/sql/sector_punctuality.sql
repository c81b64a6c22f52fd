WITH archives AS (
    SELECT split_part(path, '/', 1) AS sector,
        try_strptime(regexp_extract(path, '^[^/]+/Releves_quotidien_(\d{8})\.zip$', 1), '%Y%m%d') AS day,
        date_diff('microsecond', day + INTERVAL 30 HOUR, landed_at) / 3600e6 AS hours_late
    FROM daily_archives
)
SELECT sector, count(*) AS archives, count(*) FILTER (hours_late > 0) AS late_archives,
    date_diff('day', min(day), (SELECT max(day) FROM archives)) + 1 - count(*) AS skipped_days,
    max(hours_late) FILTER (hours_late > 0) AS most_hours_late
FROM archives WHERE day IS NOT NULL GROUP BY sector
