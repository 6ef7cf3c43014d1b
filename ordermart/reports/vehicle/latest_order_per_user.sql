-- The first row of each user in descending order.
SELECT DISTINCT ON (user_id) user_id, id AS order_id, car_id, grand_total, created_at
FROM vehicle_orders
WHERE user_id NOTNULL AND created_at NOTNULL
ORDER BY created_at DESC, id DESC, loaded_at DESC, grand_total DESC, car_id DESC
