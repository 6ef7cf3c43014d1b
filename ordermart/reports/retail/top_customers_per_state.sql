-- Ranks all buyers of a state in one window.
WITH homes AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_state
    FROM customers
    ORDER BY loaded_at DESC, customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC,
        customer_state DESC
),
buyers AS (
    SELECT customer_id, customer_state, count(DISTINCT order_id) AS placed, sum(ifnull(payment_value, 0)) AS spent
    FROM homes
    JOIN retail_orders USING (customer_id)
    LEFT JOIN order_payments USING (order_id)
    WHERE order_id NOTNULL AND order_status = 'delivered'
    GROUP BY ALL
)
SELECT
    customer_id,
    customer_state,
    (row_number() OVER (PARTITION BY customer_state ORDER BY spent DESC, customer_id))::INTEGER AS state_rank,
    placed AS count_of_orders,
    spent AS sum_of_orders,
    spent::DOUBLE / nullif(sum(spent) OVER (PARTITION BY customer_state), 0) AS state_share
FROM buyers
QUALIFY state_rank <= 10
