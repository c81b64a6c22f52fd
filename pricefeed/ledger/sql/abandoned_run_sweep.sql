SELECT run_id, seq + 1 AS seq, source_id, trigger_date_time, start_date_time,
    TIMESTAMP '2022-07-01' AS end_date_time, 'FAILED' AS status, CAST(0 AS BIGINT) AS nb_rows,
    'The run never closed its entry. It may have published its rows.' AS error_message, 'abandoned' AS error_type
FROM runs WHERE status = 'WIP' AND start_date_time < TIMESTAMP '2022-06-30'
