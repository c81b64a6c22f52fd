SELECT source_id, max(start_date_time) FILTER (status = 'OK') AS last_ok_at,
    CAST(DATE '2022-07-01' - CAST(last_ok_at AS DATE) AS INTEGER) AS days_behind,
    CASE WHEN days_behind IS NULL THEN 'never' WHEN days_behind = 1 THEN 'current'
        WHEN days_behind <= 29 THEN 'catchup' ELSE 'gap' END AS state,
    count(*) FILTER (status = 'WIP' AND start_date_time < TIMESTAMP '2022-06-30') AS stuck_runs
FROM runs WHERE start_date_time < TIMESTAMP '2022-07-01' GROUP BY source_id
