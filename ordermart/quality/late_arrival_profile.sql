-- The cumulative share is the cumulative distribution of the delay over single rows.
WITH delays AS (
    SELECT 'vehicle_orders' AS table_name, greatest(loaded_at::DATE - created_at::DATE, 0) AS late, 2 AS allowed
    FROM vehicle_orders
    WHERE created_at NOTNULL
    UNION ALL
    SELECT 'retail_orders', greatest(loaded_at::DATE - order_purchase_timestamp::DATE, 0), 5
    FROM retail_orders
    WHERE order_purchase_timestamp NOTNULL
)
SELECT table_name, late::INTEGER AS days_late, count(*) AS row_count, cumulative_share,
    late <= allowed AS within_lookback
FROM (SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY late) AS cumulative_share FROM delays)
GROUP BY ALL
