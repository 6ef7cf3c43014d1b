-- The first arrival of each order beside the first arrival of a payment for it.
SELECT *, if(first_payment_at ISNULL, 'unpaid', 'paid_late') AS payment_state
FROM (SELECT order_id, min(loaded_at) AS order_loaded_at FROM retail_orders WHERE order_id NOTNULL GROUP BY ALL)
LEFT JOIN (SELECT order_id, min(loaded_at) AS first_payment_at FROM order_payments WHERE payment_value > 0 GROUP BY ALL)
    USING (order_id)
WHERE first_payment_at ISNULL OR first_payment_at > order_loaded_at + INTERVAL 120 HOUR
