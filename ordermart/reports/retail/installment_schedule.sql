-- One row for every single installment, which the job avoids.
WITH charges AS (
    SELECT purchase_month, (payment_value::DECIMAL(30, 2) * 100)::BIGINT AS cents,
        greatest(payment_installments, 1) AS n
    FROM order_payments
    JOIN (
        SELECT order_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS purchase_month
        FROM retail_orders
        GROUP BY ALL
    ) USING (order_id)
    WHERE payment_type = 'credit_card' AND payment_value > 0 AND purchase_month NOTNULL
)
SELECT
    purchase_month,
    (purchase_month + to_months(k::INTEGER))::DATE AS due_month,
    count(*) AS installment_count,
    (sum(cents // n + if(k = 1, cents % n, 0))::DECIMAL(34, 0) * 0.01)::DECIMAL(38, 2) AS amount_due
FROM (SELECT *, unnest(generate_series(1, n)) AS k FROM charges)
GROUP BY ALL
