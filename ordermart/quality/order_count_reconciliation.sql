-- Forms every pair of a customer row and an order row.
SELECT
    customer_id,
    count(DISTINCT customer_row) AS customer_rows,
    count(DISTINCT order_id) AS summary_orders,
    count(*) AS activity_orders,
    count(DISTINCT order_id) FILTER (order_status = 'delivered' AND order_purchase_timestamp NOTNULL) AS segment_orders
FROM (SELECT customer_id, row_number() OVER () AS customer_row FROM customers)
JOIN retail_orders USING (customer_id)
WHERE order_id NOTNULL
GROUP BY customer_id
HAVING summary_orders <> activity_orders OR summary_orders <> segment_orders
