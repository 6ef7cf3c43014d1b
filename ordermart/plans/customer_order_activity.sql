-- Forms every pair of a customer row and an order row, which the job avoids.
SELECT
    customer_id,
    ifnull(customer_unique_id, customer_id) AS user_id,
    count(*) AS count_of_orders,
    min(order_purchase_timestamp) AS first_order_date,
    max(order_purchase_timestamp) AS last_order_date
FROM customers
JOIN retail_orders USING (customer_id)
WHERE order_id NOTNULL
GROUP BY ALL
