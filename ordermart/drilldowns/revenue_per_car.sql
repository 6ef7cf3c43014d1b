SELECT car_id, count(*) AS count_of_orders, sum(ifnull(grand_total, 0)) AS revenue
FROM vehicle_orders
WHERE id NOTNULL AND user_id NOTNULL AND car_id NOTNULL
GROUP BY ALL
