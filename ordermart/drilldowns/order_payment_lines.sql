SELECT o.*, payment_type, ifnull(payment_value, 0)::DECIMAL(38, 2) AS payment_value
FROM (
    SELECT order_id, min(order_purchase_timestamp) AS order_purchase_timestamp
    FROM retail_orders
    WHERE order_id NOTNULL AND customer_id NOTNULL
    GROUP BY ALL
) o
LEFT JOIN order_payments p ON p.order_id = o.order_id AND p.payment_value NOTNULL
