-- Forms every pair of a customer row and an order row, which the job avoids.
WITH priced AS (
    SELECT *, (SELECT ifnull(sum(payment_value), 0) FROM order_payments p WHERE p.order_id = o.order_id) AS worth
    FROM retail_orders o
    WHERE order_id NOTNULL
)
SELECT
    c.* EXCLUDE (loaded_at),
    sum(ifnull(worth, 0)) AS sum_of_orders,
    count(DISTINCT order_id) AS count_of_orders,
    sum(ifnull(worth, 0))::DOUBLE / count(*) AS avg_order_value,
    max(order_purchase_timestamp) AS last_order_date,
    min(order_purchase_timestamp) AS first_order_date
FROM customers c
LEFT JOIN priced ON priced.customer_id = c.customer_id
WHERE c.customer_id NOTNULL
GROUP BY ALL
