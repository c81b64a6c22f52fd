WITH openings AS (
    SELECT * FROM run_events WHERE status = 'WIP' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1
),
closings AS (
    SELECT * FROM run_events WHERE status IN ('OK', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1
)
SELECT run_id, coalesce(o.source_id, c.source_id) AS source_id,
    coalesce(o.start_date_time, c.start_date_time) AS started_at, c.end_date_time AS ended_at, c.status AS outcome,
    CASE WHEN c.seq IS NULL THEN 'open' WHEN o.seq IS NULL THEN 'orphan'
        WHEN c.end_date_time > o.start_date_time + INTERVAL 15 MINUTE THEN 'slow' ELSE 'on_time' END AS verdict
FROM openings o FULL JOIN closings c USING (run_id)
