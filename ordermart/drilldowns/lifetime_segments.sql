SELECT
    c.customer_id,
    count(DISTINCT order_id) AS count_of_orders,
    CASE WHEN count_of_orders >= 5 THEN 'High Value' WHEN count_of_orders >= 2 THEN 'Medium Value'
         WHEN count_of_orders = 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
FROM customers c
LEFT JOIN retail_orders o ON o.customer_id = c.customer_id AND order_status = 'delivered'
WHERE c.customer_id NOTNULL
GROUP BY c.customer_id
