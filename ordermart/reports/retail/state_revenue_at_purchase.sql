-- Pairs each order row with all rows of its customer and keeps the best match.
WITH located AS (
    SELECT DISTINCT ON (order_row) order_id, order_purchase_timestamp AS bought_at, customer_state
    FROM (SELECT * EXCLUDE (loaded_at), row_number() OVER () AS order_row FROM retail_orders)
    JOIN customers USING (customer_id)
    WHERE order_id NOTNULL AND order_purchase_timestamp NOTNULL
    ORDER BY if(loaded_at <= order_purchase_timestamp, loaded_at, NULL) DESC, loaded_at,
             customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC
)
SELECT
    customer_state,
    date_trunc('month', bought_at)::DATE AS purchase_month,
    count(DISTINCT order_id) AS count_of_orders,
    sum(ifnull(payment_value, 0)) AS sum_of_orders
FROM located
LEFT JOIN order_payments USING (order_id)
GROUP BY ALL
