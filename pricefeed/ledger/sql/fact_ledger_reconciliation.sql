WITH entries AS (
    SELECT source_id, start_date_time AS started_at, status, nb_rows FROM runs
    UNION ALL SELECT source_id, start_date_time, status, nb_rows FROM (SELECT DISTINCT * FROM backfill_runs)
    UNION ALL SELECT source_id, execution_date_time, NULL, NULL FROM daily_prices
)
SELECT source_id, started_at, count(status) AS ledger_runs,
    CAST(coalesce(sum(nb_rows) FILTER (status = 'OK'), 0) AS BIGINT) AS logged_rows,
    count(*) - count(status) AS table_rows,
    CASE WHEN ledger_runs = 0 THEN 'unlogged'
        WHEN table_rows > 0 AND count(*) FILTER (status = 'OK') = 0 THEN 'unconfirmed'
        WHEN logged_rows <> table_rows THEN 'mismatch' ELSE 'consistent' END AS verdict
FROM entries WHERE source_id IN (SELECT source_id FROM daily_prices) GROUP BY source_id, started_at
