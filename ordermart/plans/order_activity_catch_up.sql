-- Each customer keeps the figures of the last run that touched them, or else those of the starting table.
WITH placed AS (SELECT * FROM retail_orders WHERE order_id NOTNULL),
runs AS (SELECT unnest(generate_series(DATE '2024-12-25', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS run_day),
last_runs AS (
    SELECT customer_id, max(run_day) AS refreshed_for
    FROM placed
    JOIN runs ON loaded_at < run_day + INTERVAL 26 HOUR AND order_purchase_timestamp::DATE BETWEEN run_day - 5
        AND run_day
    GROUP BY ALL
),
accounts AS (
    SELECT DISTINCT ON (customer_id) customer_id, ifnull(customer_unique_id, customer_id) AS user_id
    FROM customers
    ORDER BY loaded_at DESC, customer_unique_id DESC NULLS LAST
)
SELECT
    customer_id,
    user_id,
    count(*) AS count_of_orders,
    min(order_purchase_timestamp) AS first_order_date,
    max(order_purchase_timestamp) AS last_order_date,
    refreshed_for
FROM accounts
JOIN placed USING (customer_id)
LEFT JOIN last_runs USING (customer_id)
WHERE loaded_at < ifnull(refreshed_for, DATE '2024-12-24') + INTERVAL 26 HOUR
GROUP BY ALL
