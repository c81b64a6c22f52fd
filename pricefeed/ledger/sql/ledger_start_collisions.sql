WITH started AS (SELECT * REPLACE (date_trunc('second', start_date_time) AS start_date_time) FROM runs),
closers AS (
    SELECT * FROM started WHERE status IN ('OK', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY start_date_time ORDER BY end_date_time DESC, run_id DESC) = 1
)
SELECT start_date_time, count(*) AS runs, count(DISTINCT r.source_id) AS sources,
    c.run_id AS last_run_id, c.status AS last_status,
    count(*) FILTER (r.status <> c.status OR r.nb_rows <> c.nb_rows) AS overwritten
FROM started r LEFT JOIN closers c USING (start_date_time)
GROUP BY start_date_time, c.run_id, c.status HAVING count(*) > 1
