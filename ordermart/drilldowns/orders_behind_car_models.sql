SELECT id AS order_id, * EXCLUDE (id) FROM vehicle_orders WHERE id NOTNULL AND user_id NOTNULL AND car_id NOTNULL
