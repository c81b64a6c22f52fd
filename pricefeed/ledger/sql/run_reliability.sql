WITH monthly AS (SELECT *, CAST(date_trunc('month', start_date_time) AS DATE) AS month_start FROM runs),
errors AS (
    SELECT source_id, month_start, error_type AS top_error_type FROM monthly
    WHERE status = 'FAILED' AND error_type IS NOT NULL GROUP BY source_id, month_start, error_type
    QUALIFY row_number() OVER (PARTITION BY source_id, month_start ORDER BY count(*) DESC, error_type) = 1
)
SELECT source_id, month_start, count(*) AS runs,
    count(*) FILTER (status = 'OK') AS ok_runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    count(*) FILTER (status = 'WIP') AS open_runs,
    CAST(coalesce(sum(nb_rows) FILTER (status = 'OK'), 0) AS BIGINT) AS rows_written,
    median((epoch_us(end_date_time) - epoch_us(start_date_time)) / 1e6) FILTER (status = 'OK') AS median_seconds,
    top_error_type
FROM monthly LEFT JOIN errors USING (source_id, month_start)
GROUP BY source_id, month_start, top_error_type
