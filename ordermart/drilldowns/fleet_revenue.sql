SELECT c.id AS car_id, count(o.id) AS count_of_orders, sum(ifnull(o.grand_total, 0)) AS revenue
FROM (SELECT DISTINCT id FROM cars WHERE id NOTNULL) c
LEFT JOIN vehicle_orders o ON o.car_id = c.id AND o.id NOTNULL AND o.user_id NOTNULL
GROUP BY ALL
