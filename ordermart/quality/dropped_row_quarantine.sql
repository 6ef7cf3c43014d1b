-- For each model and table, the required columns that each row lacks.
WITH lacking AS (
    SELECT ['car_model_orders'] AS models, 'vehicle_orders' AS table_name,
           [if(id ISNULL, 'id', NULL), if(car_id ISNULL, 'car_id', NULL), if(user_id ISNULL, 'user_id', NULL)] AS gaps
    FROM vehicle_orders
    UNION ALL
    SELECT ['car_model_orders'], 'cars', [if(id ISNULL, 'id', NULL), if(model_id ISNULL, 'model_id', NULL)] FROM cars
    UNION ALL
    SELECT ['car_model_orders'], 'car_models', [if(name_en ISNULL, 'name_en', NULL)] FROM car_models
    UNION ALL
    SELECT ['customer_lifetime_value'], 'vehicle_orders',
           [if(user_id ISNULL, 'user_id', NULL), if(created_at ISNULL, 'created_at', NULL)]
    FROM vehicle_orders
    UNION ALL
    SELECT ['customer_payment_summary', 'customer_order_activity', 'customer_segments'], 'customers',
           [if(customer_id ISNULL, 'customer_id', NULL)]
    FROM customers
    UNION ALL
    SELECT ['customer_payment_summary', 'customer_order_activity'], 'retail_orders',
           [if(order_id ISNULL, 'order_id', NULL), if(customer_id ISNULL, 'customer_id', NULL)]
    FROM retail_orders
    UNION ALL
    SELECT ['customer_segments'], 'retail_orders', [if(customer_id ISNULL, 'customer_id', NULL)] FROM retail_orders
    UNION ALL
    SELECT ['customer_payment_summary'], 'order_payments', [if(order_id ISNULL, 'order_id', NULL)] FROM order_payments
    UNION ALL
    SELECT ['customer_segments'], 'order_payments',
           [if(order_id ISNULL, 'order_id', NULL), if(payment_value ISNULL, 'payment_value', NULL)]
    FROM order_payments
)
SELECT model_name, table_name, null_columns, count(*) AS dropped_rows
FROM (SELECT unnest(models) AS model_name, table_name, list_aggregate(gaps, 'string_agg', ',') AS null_columns
    FROM lacking)
WHERE null_columns NOTNULL
GROUP BY ALL
