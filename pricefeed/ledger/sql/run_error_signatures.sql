SELECT error_type,
    regexp_replace(regexp_replace(error_message, '\B''[^''\n]*''\B|"[^"\n]*"', '<text>', 'g'), '\d+', '<n>', 'g') AS signature,
    count(*) AS failures, count(DISTINCT source_id) AS sources,
    min(start_date_time) AS first_seen_at, max(start_date_time) AS last_seen_at,
    last(run_id ORDER BY start_date_time, run_id) AS last_run_id
FROM runs WHERE status = 'FAILED' GROUP BY error_type, signature
