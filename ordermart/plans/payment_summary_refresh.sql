-- Refreshed customers see all their orders, the others those loaded before the interval. A payment loaded
-- since then makes its customer a refreshed one, so payments need no such filter.
WITH priced AS (
    SELECT o.*, ifnull(p.worth, 0) AS worth, p.last_paid
    FROM retail_orders o
    LEFT JOIN (
        SELECT order_id, sum(payment_value) AS worth, max(loaded_at) AS last_paid FROM order_payments GROUP BY ALL
    ) p USING (order_id)
    WHERE order_id NOTNULL AND customer_id NOTNULL
),
accounts AS (
    SELECT customer_id, min(loaded_at) >= TIMESTAMP '2024-12-01' OR customer_id IN (
        SELECT customer_id
        FROM priced
        WHERE order_purchase_timestamp >= TIMESTAMP '2024-11-26' OR last_paid >= TIMESTAMP '2024-12-01'
    ) AS refreshed
    FROM customers
    WHERE customer_id NOTNULL
    GROUP BY customer_id
)
SELECT
    a.customer_id,
    sum(ifnull(worth, 0)) AS sum_of_orders,
    count(DISTINCT order_id) AS count_of_orders,
    sum(ifnull(worth, 0))::DOUBLE / count(*) AS avg_order_value,
    min(order_purchase_timestamp) AS first_order_date,
    max(order_purchase_timestamp) AS last_order_date,
    refreshed
FROM accounts a
LEFT JOIN priced o ON o.customer_id = a.customer_id AND (refreshed OR o.loaded_at < TIMESTAMP '2024-12-01')
GROUP BY ALL
