WITH expected AS (
    SELECT 'daily' AS feed, sector, '/Releves_quotidien_' AS prefix,
        strftime(DATE '2022-01-20' - CAST(unnest(range(1, 30)) AS INTEGER), '%Y%m%d') AS period
    FROM (
        SELECT DISTINCT split_part(path, '/', 1) AS sector FROM daily_archives
        WHERE try_strptime(regexp_extract(path, '^[^/]+/Releves_quotidien_(\d{8})\.zip$', 1), '%Y%m%d') IS NOT NULL
    )
    UNION ALL
    SELECT 'yearly', sector, '/Releves_annuel_', CAST(unnest(range(2019, 2023)) AS VARCHAR)
    FROM (
        SELECT DISTINCT split_part(path, '/', 1) AS sector FROM yearly_archives
        WHERE regexp_full_match(path, '[^/]+/Releves_annuel_\d{4}\.zip')
    )
)
SELECT feed, sector, period, sector || prefix || period || '.zip' AS expected_path
FROM expected
WHERE CASE feed WHEN 'daily' THEN expected_path NOT IN (SELECT path FROM daily_archives)
    ELSE expected_path NOT IN (SELECT path FROM yearly_archives) END
