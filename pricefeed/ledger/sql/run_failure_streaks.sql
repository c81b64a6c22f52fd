WITH closed AS (
    SELECT *, row_number() OVER in_order AS place, count(*) FILTER (status = 'OK') OVER in_order AS successes
    FROM runs WHERE status IN ('OK', 'FAILED')
    WINDOW in_order AS (PARTITION BY source_id ORDER BY start_date_time, run_id)
)
SELECT f.source_id, arg_min(f.run_id, f.place) AS first_run_id, min(f.start_date_time) AS first_failed_at,
    max(f.start_date_time) AS last_failed_at, count(*) AS failures, ok.end_date_time AS recovered_at
FROM closed f LEFT JOIN closed ok ON ok.status = 'OK' AND ok.source_id = f.source_id AND ok.successes = f.successes + 1
WHERE f.status = 'FAILED' GROUP BY f.source_id, f.successes, ok.end_date_time
