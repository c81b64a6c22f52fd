WITH closes AS (SELECT station_id, fuel_type, date, arg_max(nanos, updated_at) AS nanos FROM quotes GROUP BY ALL),
paired AS (
    SELECT a.fuel_type AS fuel_a, b.fuel_type AS fuel_b, a.nanos AS price_a, b.nanos AS price_b
    FROM closes a JOIN closes b USING (station_id, date) WHERE a.fuel_type < b.fuel_type
),
ranked AS (
    SELECT *, (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
        (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM paired
    WINDOW by_a AS (PARTITION BY fuel_a, fuel_b ORDER BY price_a),
        by_b AS (PARTITION BY fuel_a, fuel_b ORDER BY price_b)
)
SELECT fuel_a, fuel_b, count(*) AS pairs, median(price_b / price_a) AS median_ratio,
    CASE WHEN min(price_a) < max(price_a) AND min(price_b) < max(price_b)
        THEN corr(rank_a, rank_b) END AS rank_correlation
FROM ranked GROUP BY fuel_a, fuel_b HAVING count(*) >= 30
