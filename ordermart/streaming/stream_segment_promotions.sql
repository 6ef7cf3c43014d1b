-- Works on the sorted list of each customer's purchase times.
WITH purchases AS (
    SELECT customer_id, order_id, min(order_purchase_timestamp) AS bought_at
    FROM retail_orders
    WHERE order_status = 'delivered' AND order_id NOTNULL AND order_purchase_timestamp NOTNULL
    GROUP BY ALL
),
listed AS (
    SELECT customer_id, count(order_id) AS n, list(bought_at ORDER BY bought_at) AS times
    FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id NOTNULL)
    LEFT JOIN purchases USING (customer_id)
    GROUP BY ALL
)
SELECT
    customer_id,
    n AS count_of_orders,
    CASE WHEN n >= 5 THEN 'High Value' WHEN n >= 2 THEN 'Medium Value'
         WHEN n = 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment,
    times[1] AS low_since,
    times[2] AS medium_since,
    times[5] AS high_since
FROM listed
