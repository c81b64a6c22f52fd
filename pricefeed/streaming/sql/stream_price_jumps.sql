WITH known AS (
    SELECT * FROM priced WHERE station_id IS NOT NULL AND nanos > 0
    QUALIFY coalesce(updated_at > max(updated_at) OVER (
        PARTITION BY station_id, fuel_type ORDER BY received_at, updated_at, nanos DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT station_id, fuel_type, updated_at, price, received_at,
    lag(updated_at) OVER in_order AS previous_at, lag(price) OVER in_order AS previous_price
FROM known WINDOW in_order AS (PARTITION BY station_id, fuel_type ORDER BY updated_at)
QUALIFY CAST(abs(nanos - lag(nanos) OVER in_order) AS HUGEINT) * 10 > lag(nanos) OVER in_order
