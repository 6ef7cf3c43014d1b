-- One flag per row and audited column.
SELECT
    column_name,
    count(missing) AS total_rows,
    count(*) FILTER (missing) AS violations,
    violations = 0 AS passed,
    column_name || ' must not be null' AS message
FROM (VALUES ('order_id'), ('user_id'), ('car_id'), ('name_en')) audited (column_name)
LEFT JOIN (
    SELECT 'order_id' AS column_name, id ISNULL AS missing FROM vehicle_orders
    UNION ALL SELECT 'user_id', user_id ISNULL FROM vehicle_orders
    UNION ALL SELECT 'car_id', car_id ISNULL FROM vehicle_orders
    UNION ALL SELECT 'name_en', name_en ISNULL FROM car_models
) USING (column_name)
GROUP BY column_name
