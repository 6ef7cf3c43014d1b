SELECT order_id, sum(payment_value) AS payment_value FROM order_payments WHERE order_id NOTNULL GROUP BY ALL
