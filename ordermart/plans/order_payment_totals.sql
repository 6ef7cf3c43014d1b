-- Each order row looks up its own payments.
SELECT
    order_id,
    customer_id,
    order_status,
    order_purchase_timestamp,
    (SELECT ifnull(sum(payment_value), 0) FROM order_payments p WHERE p.order_id = o.order_id) AS order_payment_value,
    (SELECT count(DISTINCT payment_sequential) FROM order_payments p WHERE p.order_id = o.order_id) AS payment_count,
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
FROM retail_orders o
WHERE order_id NOTNULL AND customer_id NOTNULL
