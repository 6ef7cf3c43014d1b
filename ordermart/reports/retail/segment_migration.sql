-- Gives every customer a row in every quarter, which the job avoids.
WITH bought AS (
    SELECT customer_id, order_id, date_trunc('quarter', order_purchase_timestamp)::DATE AS quarter_start
    FROM retail_orders
    SEMI JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_id NOTNULL AND order_purchase_timestamp NOTNULL
),
grid AS (
    SELECT customer_id, unnest((
        SELECT generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH) FROM bought
    ))::DATE AS quarter_start
    FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id NOTNULL)
),
standing AS (
    SELECT customer_id, quarter_start,
           CASE WHEN n >= 5 THEN 'High Value' WHEN n >= 2 THEN 'Medium Value'
                WHEN n = 1 THEN 'Low Value' ELSE 'No Orders' END AS to_segment
    FROM (
        SELECT customer_id, quarter_start, count(DISTINCT order_id) AS n
        FROM grid
        LEFT JOIN bought USING (customer_id, quarter_start)
        GROUP BY ALL
    )
)
SELECT
    quarter_start,
    from_segment,
    to_segment,
    count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY quarter_start, from_segment) AS from_share
FROM (SELECT *, lag(to_segment) OVER (PARTITION BY customer_id ORDER BY quarter_start) AS from_segment FROM standing)
WHERE from_segment NOTNULL
GROUP BY quarter_start, from_segment, to_segment
