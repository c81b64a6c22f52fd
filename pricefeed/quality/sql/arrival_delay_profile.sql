WITH delays AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month_start,
        CAST(CAST(min(received_at) AS DATE) - date AS INTEGER) AS delay_days
    FROM accepted GROUP BY station_id, fuel_type, updated_at, date
)
SELECT month_start, delay_days, count(*) AS updates,
    sum(count(*)) OVER (PARTITION BY month_start ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY month_start) AS cumulative_share
FROM delays GROUP BY month_start, delay_days
