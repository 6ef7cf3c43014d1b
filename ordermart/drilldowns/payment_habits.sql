SELECT
    customer_id,
    count(DISTINCT o.order_id) AS count_of_orders,
    count(DISTINCT o.order_id) FILTER (payment_type = 'credit_card') AS credit_card_orders,
    count(DISTINCT o.order_id) FILTER (payment_installments > 1) AS installment_orders
FROM retail_orders o
LEFT JOIN order_payments p ON p.order_id = o.order_id AND payment_value NOTNULL
WHERE order_status = 'delivered' AND customer_id NOTNULL
GROUP BY ALL
