-- The two catalogue tables record no loads.
SELECT 'vehicle_orders' AS table_name, count(*) AS total_rows, min(loaded_at) AS first_load,
    max(loaded_at) AS latest_load
FROM vehicle_orders
UNION ALL SELECT 'cars', count(*), NULL, NULL FROM cars
UNION ALL SELECT 'car_models', count(*), NULL, NULL FROM car_models
UNION ALL SELECT 'customers', count(*), min(loaded_at), max(loaded_at) FROM customers
UNION ALL SELECT 'retail_orders', count(*), min(loaded_at), max(loaded_at) FROM retail_orders
UNION ALL SELECT 'order_payments', count(*), min(loaded_at), max(loaded_at) FROM order_payments
