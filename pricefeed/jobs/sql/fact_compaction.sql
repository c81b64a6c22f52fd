SELECT *, count(*) OVER (PARTITION BY source_id, fuel_type, date) AS versions
FROM daily_prices
QUALIFY row_number() OVER (
    PARTITION BY source_id, fuel_type, date
    ORDER BY execution_date_time DESC, trigger_date_time DESC, average_price DESC NULLS LAST
) = 1
