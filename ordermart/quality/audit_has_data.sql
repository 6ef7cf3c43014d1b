-- Every date between the first and the last load, once for each audited column.
WITH days AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE AS load_date
    FROM vehicle_orders
)
SELECT
    load_date,
    column_name,
    count(loaded_at) AS total_rows,
    total_rows - CASE column_name WHEN 'user_id' THEN count(user_id) ELSE count(created_at) END AS violations,
    total_rows > 0 AND violations = 0 AS passed
FROM (SELECT load_date, unnest(['user_id', 'created_at']) AS column_name FROM days)
LEFT JOIN vehicle_orders ON loaded_at::DATE = load_date
GROUP BY load_date, column_name
