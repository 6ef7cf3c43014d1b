-- All order rows at once, joined to the newest row of their customer.
SELECT
    customer_id,
    user_id,
    count(*) AS count_of_orders,
    min(order_purchase_timestamp) AS first_order_date,
    max(order_purchase_timestamp) AS last_order_date
FROM retail_orders
JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, ifnull(customer_unique_id, customer_id) AS user_id
    FROM customers
    ORDER BY loaded_at DESC, customer_unique_id DESC
) USING (customer_id)
WHERE order_id NOTNULL
GROUP BY ALL
