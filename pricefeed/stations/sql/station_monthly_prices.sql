WITH held AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY station_id, fuel_type ORDER BY updated_at) AS replaced_at
    FROM quotes
),
months AS (
    SELECT station_id, fuel_type, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS quotes,
        arg_min(price, updated_at) AS open_price, max(price) AS high_price,
        min(price) AS low_price, arg_max(price, updated_at) AS close_price
    FROM quotes GROUP BY ALL
),
overlapping AS (
    SELECT months.*, price, epoch_us(least(replaced_at, month_start + INTERVAL 1 MONTH))
        - epoch_us(greatest(updated_at, CAST(month_start AS TIMESTAMP))) AS span
    FROM months JOIN held USING (station_id, fuel_type)
)
SELECT * EXCLUDE (price, span), sum(price * span) / sum(span) AS time_weighted_price
FROM overlapping WHERE span > 0 GROUP BY ALL
