SELECT user_id, min(created_at) AS first_order_date,
    row_number() OVER (ORDER BY min(created_at), user_id) AS user_number
FROM vehicle_orders
WHERE user_id NOTNULL AND created_at NOTNULL
GROUP BY user_id
