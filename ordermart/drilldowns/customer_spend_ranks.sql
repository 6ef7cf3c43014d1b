SELECT *, percent_rank() OVER (ORDER BY sum_of_orders) AS spend_percent_rank
FROM (
    SELECT customer_id, sum(ifnull(payment_value, 0)) AS sum_of_orders
    FROM retail_orders
    LEFT JOIN order_payments USING (order_id)
    WHERE order_id NOTNULL AND customer_id NOTNULL
    GROUP BY ALL
)
