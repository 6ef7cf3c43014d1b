-- A record is a row without its arrival time.
SELECT DISTINCT * EXCLUDE (loaded_at) FROM vehicle_orders WHERE id NOTNULL
