SELECT payment_type, payment_installments, avg(payment_value) AS mean_value FROM order_payments GROUP BY ALL
