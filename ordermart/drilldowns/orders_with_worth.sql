SELECT
    order_id,
    customer_id,
    order_purchase_timestamp,
    (SELECT ifnull(sum(payment_value), 0) FROM order_payments p WHERE p.order_id = o.order_id) AS worth
FROM retail_orders o
WHERE order_id NOTNULL AND customer_id NOTNULL
