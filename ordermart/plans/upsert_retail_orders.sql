-- Batch rows are loaded after all target rows, so the newest row overall is the one that stays.
SELECT
    *,
    CASE WHEN loaded_at < TIMESTAMP '2024-12-01' THEN 'kept'
         WHEN min(loaded_at) OVER (PARTITION BY order_id) < TIMESTAMP '2024-12-01' THEN 'updated'
         ELSE 'inserted' END AS merge_action
FROM retail_orders
WHERE order_id NOTNULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, order_delivered_customer_date DESC, order_approved_at DESC,
             order_purchase_timestamp DESC, order_status DESC, customer_id DESC
)
