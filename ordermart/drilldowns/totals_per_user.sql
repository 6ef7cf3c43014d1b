SELECT user_id, sum(ifnull(grand_total, 0)) AS life_time_value, count(id) AS count_of_orders,
    max(created_at) AS last_order_date
FROM vehicle_orders
WHERE user_id NOTNULL AND created_at NOTNULL
GROUP BY ALL
