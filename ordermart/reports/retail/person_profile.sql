-- Joins single order rows to their accounts and payments.
WITH accounts AS (
    SELECT DISTINCT ON (customer_id) customer_id, ifnull(customer_unique_id, customer_id) AS user_id
    FROM customers
    WHERE customer_id NOTNULL
    ORDER BY loaded_at DESC, customer_unique_id DESC
),
placed AS (
    SELECT a.*, order_id, order_purchase_timestamp AS bought_at
    FROM accounts a
    LEFT JOIN retail_orders o ON o.customer_id = a.customer_id AND order_id NOTNULL
),
habits AS (
    SELECT DISTINCT ON (user_id) user_id, payment_type
    FROM placed
    JOIN order_payments USING (order_id)
    WHERE payment_type NOTNULL
    GROUP BY user_id, payment_type
    ORDER BY count(DISTINCT order_id) DESC, payment_type
)
SELECT
    user_id,
    count(DISTINCT customer_id) AS account_count,
    count(DISTINCT order_id) AS count_of_orders,
    sum(ifnull(worth, 0)) AS sum_of_orders,
    min(bought_at) AS first_order_date,
    max(bought_at) AS last_order_date,
    any_value(payment_type) AS main_payment_type
FROM placed
LEFT JOIN (SELECT order_id, sum(payment_value) AS worth FROM order_payments GROUP BY ALL) USING (order_id)
LEFT JOIN habits USING (user_id)
GROUP BY user_id
