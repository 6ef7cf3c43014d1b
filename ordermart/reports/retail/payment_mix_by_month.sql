-- Distinct counts straight over the payment rows.
SELECT
    purchase_month,
    payment_type,
    count(*) AS payment_rows,
    count(DISTINCT order_id) AS count_of_orders,
    count(DISTINCT order_id) FILTER (payment_installments > 1) AS installment_orders,
    sum(payment_value) AS payment_total,
    payment_total::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY purchase_month), 0) AS value_share
FROM order_payments
JOIN (
    SELECT order_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS purchase_month
    FROM retail_orders
    WHERE order_status = 'delivered' AND order_purchase_timestamp NOTNULL
    GROUP BY ALL
) USING (order_id)
WHERE payment_value NOTNULL
GROUP BY purchase_month, payment_type
