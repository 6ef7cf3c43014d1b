SELECT car_id, count(DISTINCT user_id) AS user_count
FROM vehicle_orders
WHERE id NOTNULL AND user_id NOTNULL AND car_id NOTNULL
GROUP BY ALL
