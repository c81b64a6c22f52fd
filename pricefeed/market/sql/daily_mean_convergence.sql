WITH days AS (
    SELECT fuel_type, date, wait_days, count(*) AS prices,
        count(*) FILTER (CAST(received_at AS DATE) <= date + wait_days) AS received,
        round_even(sum(nanos) FILTER (CAST(received_at AS DATE) <= date + wait_days) / (received * 1e6), 0) / 1000 AS early,
        round_even(sum(nanos) / (prices * 1e6), 0) / 1000 AS final
    FROM (SELECT *, unnest([1, 2, 3, 7, 14, 29]) AS wait_days FROM priced)
    GROUP BY fuel_type, date, wait_days
)
SELECT fuel_type, wait_days, sum(received) / sum(prices) AS received_share, count(*) AS days,
    count(*) FILTER (early IS DISTINCT FROM final) AS unsettled_days, max(abs(early - final)) AS largest_revision
FROM days GROUP BY fuel_type, wait_days
