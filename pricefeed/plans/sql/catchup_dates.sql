WITH restarts AS (
    SELECT latest, DATE '2021-12-27' + CAST(unnest(range(41)) AS INTEGER) AS run_day
    FROM (SELECT max(date) AS latest FROM daily_prices)
),
served AS (SELECT *, run_day - CAST(unnest(range(1, 30)) AS INTEGER) AS date FROM restarts)
SELECT run_day, date, CASE WHEN run_day - 29 >= latest THEN 'gap' ELSE 'catchup' END AS branch,
    'Releves_quotidien_' || strftime(date, '%Y%m%d') || '.zip' AS file_name
FROM served WHERE date >= latest
