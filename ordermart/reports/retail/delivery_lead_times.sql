-- Quantiles are picked from the sorted list of each group's durations.
WITH durations AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        unnest(['approval', 'delivery']) AS stage,
        (epoch_us(unnest([order_approved_at, order_delivered_customer_date])) - epoch_us(order_purchase_timestamp))
            / 3.6e9 AS hours
    FROM retail_orders
    WHERE order_status = 'delivered'
)
SELECT
    purchase_month,
    stage,
    count(*) FILTER (hours < 0) AS negative_rows,
    count(*) FILTER (hours >= 0) AS measured_rows,
    avg(hours) FILTER (hours >= 0) AS mean_hours,
    (list(hours ORDER BY hours) FILTER (hours >= 0))[(measured_rows + 1) // 2] AS median_hours,
    (list(hours ORDER BY hours) FILTER (hours >= 0))[(9 * measured_rows + 9) // 10] AS p90_hours
FROM durations
WHERE hours NOTNULL
GROUP BY purchase_month, stage
