-- The batch model for the default window, with each customer taken in their newest row.
SELECT
    c.*,
    count(DISTINCT o.order_id) AS count_of_orders,
    sum(ifnull(p.payment_value, 0)) AS sum_of_orders,
    sum_of_orders::DOUBLE / count(*) AS avg_order_value,
    max(o.bought_at) AS most_recent_order_date,
    min(o.bought_at) AS first_order_date,
    count(DISTINCT o.order_id) FILTER (p.payment_type = 'credit_card') AS credit_card_orders,
    count(DISTINCT o.order_id) FILTER (p.payment_installments > 1) AS installment_orders,
    CASE WHEN count_of_orders >= 5 THEN 'High Value' WHEN count_of_orders >= 2 THEN 'Medium Value'
         WHEN count_of_orders = 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
FROM (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (loaded_at)
    FROM customers
    WHERE customer_id NOTNULL
    ORDER BY loaded_at DESC, customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC,
             customer_state DESC
) c
LEFT JOIN (SELECT *, order_purchase_timestamp AS bought_at FROM retail_orders WHERE order_status = 'delivered') o
    ON o.customer_id = c.customer_id AND o.bought_at BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
LEFT JOIN order_payments p ON p.order_id = o.order_id AND p.payment_value NOTNULL
GROUP BY ALL
