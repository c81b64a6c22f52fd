SELECT station_id, fuel_type, updated_at, price FROM quotes
QUALIFY row_number() OVER (PARTITION BY station_id, fuel_type ORDER BY updated_at DESC) = 1
