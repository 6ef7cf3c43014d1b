-- The key and order count of every row that each model builds, and from those the report.
WITH accounts AS (SELECT * EXCLUDE (loaded_at) FROM customers WHERE customer_id NOTNULL),
built AS (
    SELECT 'car_model_orders' AS model_name, m.name_en AS row_key, count(*) AS placed
    FROM vehicle_orders o
    JOIN cars c ON c.id = o.car_id
    JOIN car_models m ON m.id = c.model_id
    WHERE o.id NOTNULL AND o.user_id NOTNULL AND m.name_en NOTNULL
    GROUP BY m.name_en
    UNION ALL
    SELECT 'customer_lifetime_value', user_id::VARCHAR, count(id)
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
    GROUP BY user_id
    UNION ALL
    SELECT 'customer_payment_summary', customer_id,
           (SELECT count(DISTINCT order_id) FROM retail_orders o WHERE o.customer_id = a.customer_id)
    FROM (SELECT DISTINCT * FROM accounts) a
    UNION ALL
    SELECT 'customer_order_activity', customer_id, count(*)
    FROM accounts
    JOIN retail_orders USING (customer_id)
    WHERE order_id NOTNULL
    GROUP BY customer_id, ifnull(customer_unique_id, customer_id)
    UNION ALL
    SELECT 'customer_segments', customer_id, (
        SELECT count(DISTINCT order_id)
        FROM retail_orders o
        WHERE o.customer_id = a.customer_id
          AND order_status = 'delivered'
          AND order_purchase_timestamp BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
    )
    FROM accounts a
)
SELECT
    model_name,
    count(sound) AS built_rows,
    count(*) FILTER (NOT sound) AS held_rows,
    count(*) FILTER (sound) AS published_rows,
    ifnull(sum(placed) FILTER (sound), 0)::BIGINT AS published_orders
FROM (
    VALUES ('car_model_orders'), ('customer_lifetime_value'), ('customer_payment_summary'),
           ('customer_order_activity'), ('customer_segments'), ('empty_model')
) models (model_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY model_name, row_key) = 1 AS sound FROM built) USING (model_name)
GROUP BY ALL
