WITH marked AS (SELECT *, nanos IS DISTINCT FROM lag(nanos) OVER in_order AS is_new FROM quotes
    WINDOW in_order AS (PARTITION BY station_id, fuel_type ORDER BY updated_at)),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY station_id, fuel_type ORDER BY updated_at) AS stretch
    FROM marked
)
SELECT station_id, fuel_type, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY station_id, fuel_type ORDER BY stretch) AS valid_to,
    price, count(*) AS quotes
FROM numbered GROUP BY station_id, fuel_type, stretch, price
