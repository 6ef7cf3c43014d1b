-- The default window. Each customer row looks up its own payment lines.
SELECT
    c.* EXCLUDE (loaded_at),
    f.*,
    CASE WHEN f.count_of_orders >= 5 THEN 'High Value' WHEN f.count_of_orders >= 2 THEN 'Medium Value'
         WHEN f.count_of_orders = 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
FROM customers c, LATERAL (
    SELECT
        count(DISTINCT o.order_id) AS count_of_orders,
        ifnull(sum(p.payment_value), 0) AS sum_of_orders,
        ifnull(sum(p.payment_value)::DOUBLE / count(*), 0) AS avg_order_value,
        max(o.order_purchase_timestamp) AS most_recent_order_date,
        min(o.order_purchase_timestamp) AS first_order_date,
        count(DISTINCT o.order_id) FILTER (p.payment_type = 'credit_card') AS credit_card_orders,
        count(DISTINCT o.order_id) FILTER (p.payment_installments > 1) AS installment_orders
    FROM retail_orders o
    LEFT JOIN order_payments p ON p.order_id = o.order_id AND p.payment_value NOTNULL
    WHERE o.customer_id = c.customer_id
      AND o.order_status = 'delivered'
      AND o.order_purchase_timestamp BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
) f
WHERE c.customer_id NOTNULL
