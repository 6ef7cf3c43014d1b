-- One row per payment line before grouping, which the job avoids.
SELECT
    customer_id,
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    count(DISTINCT o.order_id) AS count_of_orders,
    sum(ifnull(payment_value, 0)) AS sum_of_orders,
    sum_of_orders::DOUBLE / count(*) AS avg_order_value,
    count(DISTINCT o.order_id) FILTER (payment_type = 'credit_card') AS credit_card_orders,
    count(DISTINCT o.order_id) FILTER (payment_installments > 1) AS installment_orders,
    CASE WHEN count_of_orders >= 5 THEN 'High Value' WHEN count_of_orders >= 2 THEN 'Medium Value'
         WHEN count_of_orders = 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
FROM retail_orders o
LEFT JOIN order_payments p ON p.order_id = o.order_id AND payment_value NOTNULL
WHERE order_status = 'delivered' AND order_purchase_timestamp NOTNULL
    AND customer_id IN (SELECT customer_id FROM customers)
GROUP BY customer_id, purchase_month
