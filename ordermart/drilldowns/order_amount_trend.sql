SELECT *, avg(grand_total) OVER latest_orders AS grand_total_moving_avg
FROM (SELECT DISTINCT created_at, id AS order_id, user_id, grand_total FROM vehicle_orders)
WHERE user_id NOTNULL AND created_at NOTNULL
WINDOW latest_orders AS (ORDER BY created_at, order_id NULLS FIRST, user_id, grand_total NULLS FIRST ROWS 29 PRECEDING)
