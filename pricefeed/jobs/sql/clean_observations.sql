SELECT station_id, fuel_type, updated_at, date, price FROM accepted
