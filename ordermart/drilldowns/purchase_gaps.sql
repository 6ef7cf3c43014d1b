SELECT
    *,
    lag(order_purchase_timestamp) OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp,
        order_id) AS previous_purchase,
    (order_purchase_timestamp::DATE - previous_purchase::DATE)::INTEGER AS gap_days
FROM (
    SELECT customer_id, order_id, min(order_purchase_timestamp) AS order_purchase_timestamp
    FROM retail_orders
    WHERE order_id NOTNULL AND customer_id NOTNULL AND order_purchase_timestamp NOTNULL
    GROUP BY ALL
)
