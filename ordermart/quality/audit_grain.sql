-- Each row as its key, null if any part of it is, and a list of its other values.
WITH contents AS (
    SELECT 'vehicle_orders' AS table_name, id::VARCHAR AS row_key,
           [user_id::VARCHAR, car_id::VARCHAR, grand_total::VARCHAR, created_at::VARCHAR] AS content
    FROM vehicle_orders
    UNION ALL SELECT 'cars', id::VARCHAR, [model_id::VARCHAR] FROM cars
    UNION ALL SELECT 'car_models', id::VARCHAR, [name_en] FROM car_models
    UNION ALL
    SELECT 'customers', customer_id, [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state]
    FROM customers
    UNION ALL
    SELECT 'retail_orders', order_id,
           [customer_id, order_status, order_purchase_timestamp::VARCHAR, order_approved_at::VARCHAR,
            order_delivered_customer_date::VARCHAR]
    FROM retail_orders
    UNION ALL
    SELECT 'order_payments', order_id || '/' || payment_sequential,
           [payment_type, payment_installments::VARCHAR, payment_value::VARCHAR]
    FROM order_payments
),
per_key AS (SELECT table_name, row_key, count(*) AS n, count(DISTINCT content) AS variants FROM contents GROUP BY ALL)
SELECT
    table_name,
    ifnull(sum(n), 0)::BIGINT AS total_rows,
    ifnull(sum(n) FILTER (row_key ISNULL), 0)::BIGINT AS null_key_rows,
    count(row_key) FILTER (n > 1) AS repeated_keys,
    ifnull(sum(n) FILTER (row_key NOTNULL AND n > 1), 0)::BIGINT AS repeated_key_rows,
    count(row_key) FILTER (variants > 1) AS conflicting_keys,
    null_key_rows + repeated_key_rows AS violations,
    violations = 0 AS passed
FROM (
    VALUES ('vehicle_orders'), ('cars'), ('car_models'), ('customers'), ('retail_orders'), ('order_payments')
) audited (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
