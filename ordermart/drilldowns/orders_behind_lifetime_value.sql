SELECT user_id, created_at, id AS order_id, grand_total FROM vehicle_orders WHERE user_id NOTNULL AND created_at NOTNULL
