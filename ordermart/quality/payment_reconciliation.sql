-- Each payment row takes the first outcome that applies.
WITH placed AS (SELECT * FROM retail_orders WHERE order_id NOTNULL),
by_known AS (SELECT * FROM placed SEMI JOIN customers USING (customer_id)),
judged AS (
    SELECT *, CASE
        WHEN order_id ISNULL THEN 'no_order_id'
        WHEN payment_value ISNULL THEN 'no_value'
        WHEN order_id NOT IN (SELECT order_id FROM placed) THEN 'unknown_order'
        WHEN order_id NOT IN (SELECT order_id FROM by_known) THEN 'no_customer'
        WHEN order_id NOT IN (SELECT order_id FROM by_known WHERE order_status = 'delivered') THEN 'not_delivered'
        ELSE 'delivered'
    END AS outcome
    FROM order_payments
)
SELECT
    date_trunc('month', loaded_at)::DATE AS load_month,
    outcome,
    count(*) AS payment_rows,
    sum(ifnull(payment_value, 0)) AS payment_total,
    count(DISTINCT order_id) AS count_of_orders
FROM judged
GROUP BY ALL
