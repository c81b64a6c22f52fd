SELECT 'daily' AS ledger, * EXCLUDE (seq) FROM runs
UNION ALL BY NAME
SELECT DISTINCT 'backfill' AS ledger, * FROM backfill_runs
