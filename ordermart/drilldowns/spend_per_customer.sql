SELECT
    customer_id,
    sum(ifnull(worth, 0)) AS sum_of_orders,
    count(DISTINCT order_id) AS count_of_orders,
    count(*) AS order_rows,
    min(order_purchase_timestamp) AS first_order_date,
    max(order_purchase_timestamp) AS last_order_date
FROM retail_orders
LEFT JOIN (SELECT order_id, sum(payment_value) AS worth FROM order_payments GROUP BY ALL) USING (order_id)
WHERE order_id NOTNULL AND customer_id NOTNULL
GROUP BY customer_id
