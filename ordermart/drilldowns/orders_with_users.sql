SELECT order_id, customer_id, user_id, order_purchase_timestamp
FROM retail_orders
JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, ifnull(customer_unique_id, customer_id) AS user_id
    FROM customers
    ORDER BY loaded_at DESC, customer_unique_id DESC
) USING (customer_id)
WHERE order_id NOTNULL
