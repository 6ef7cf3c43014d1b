-- All rows at once, with each customer taken in their newest row.
SELECT
    c.*,
    sum(ifnull(worth, 0)) AS sum_of_orders,
    count(DISTINCT order_id) AS count_of_orders,
    sum_of_orders::DOUBLE / count(*) AS avg_order_value,
    min(order_purchase_timestamp) AS first_order_date,
    max(order_purchase_timestamp) AS last_order_date
FROM (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (loaded_at)
    FROM customers
    WHERE customer_id NOTNULL
    ORDER BY loaded_at DESC, customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC,
             customer_state DESC
) c
LEFT JOIN (SELECT * FROM retail_orders WHERE order_id NOTNULL) USING (customer_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS worth FROM order_payments GROUP BY ALL) USING (order_id)
GROUP BY ALL
