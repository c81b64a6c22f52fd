-- The terms that all DuckDB statements share. `nanos` is the price in billionths of a euro, exactly.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(maj, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND maj NOT LIKE '0000%' THEN TRY_CAST(maj AS TIMESTAMP) END AS updated_at,
        CASE WHEN regexp_full_match(valeur, ' *-?\d{1,9}(\.\d{1,6})? *')
            THEN CAST(TRY_CAST(trim(valeur) AS DECIMAL(24, 6)) * 1000000 AS BIGINT) END AS millionths
    FROM price_updates
),
classified AS (
    SELECT *, nom AS fuel_type, CAST(updated_at AS DATE) AS date,
        millionths * CASE WHEN year(updated_at) < 2022 THEN 1 ELSE 1000 END AS nanos,
        nanos / 1e9 AS price,
        CASE WHEN nom IS NULL OR id IS NULL OR maj IS NULL OR valeur IS NULL THEN 'incomplete'
            WHEN millionths IS NULL AND NOT regexp_full_match(valeur, ' *[nN][aA][nN] *') THEN 'bad_price'
            WHEN updated_at IS NULL THEN 'bad_time' END AS reason
    FROM parsed
),
accepted AS (SELECT * FROM classified WHERE reason IS NULL),
priced AS (SELECT * FROM accepted WHERE nanos IS NOT NULL),
quotes AS (
    SELECT station_id, fuel_type, updated_at, date, max(nanos) AS nanos, max(price) AS price
    FROM priced WHERE station_id IS NOT NULL AND nanos > 0
    GROUP BY station_id, fuel_type, updated_at, date
),
prices_on_display AS (
    SELECT * FROM quotes WHERE date BETWEEN DATE '2022-06-30' - 29 AND DATE '2022-06-30'
    QUALIFY row_number() OVER (PARTITION BY station_id, fuel_type ORDER BY updated_at DESC) = 1
),
latest_snapshots AS (
    SELECT * FROM station_snapshots QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY file_date DESC) = 1
),
located AS (
    SELECT station_id, radians(latitude) AS north, radians(longitude) AS east FROM latest_snapshots
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
),
nearby AS (
    SELECT a.station_id, b.station_id AS neighbour
    FROM located a JOIN located b ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001
    WHERE a.station_id <> b.station_id AND 2 * 6371 * asin(sqrt(least(1,
        pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
    ))) <= 5
),
runs AS (SELECT * FROM run_events QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1)
