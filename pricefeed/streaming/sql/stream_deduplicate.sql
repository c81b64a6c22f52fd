SELECT DISTINCT station_id, fuel_type, updated_at, price FROM priced
