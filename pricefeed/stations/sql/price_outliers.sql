WITH centred AS (
    SELECT *, median(CAST(nanos AS DOUBLE)) OVER (PARTITION BY fuel_type, date) AS middle FROM quotes
    QUALIFY count(*) OVER (PARTITION BY fuel_type, date) >= 5
),
scaled AS (
    SELECT *, greatest(median(abs(nanos - middle)) OVER (PARTITION BY fuel_type, date), 5e7) AS spread FROM centred
)
SELECT station_id, fuel_type, updated_at, price, middle / 1e9 AS median_price,
    0.6745 * (nanos - middle) / spread AS score
FROM scaled WHERE 6745 * abs(nanos - middle) > 35000 * spread
