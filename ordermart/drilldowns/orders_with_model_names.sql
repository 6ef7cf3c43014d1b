SELECT o.id AS order_id, o.car_id, m.name_en, count(*) AS weight, o.grand_total
FROM (SELECT *, row_number() OVER () AS order_row FROM vehicle_orders) o
JOIN cars c ON c.id = o.car_id
JOIN car_models m ON m.id = c.model_id
WHERE o.id NOTNULL AND o.user_id NOTNULL AND m.name_en NOTNULL
GROUP BY o.order_row, o.id, o.car_id, o.grand_total, m.name_en
