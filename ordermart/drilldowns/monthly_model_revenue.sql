SELECT
    m.name_en,
    date_trunc('month', o.created_at)::DATE AS order_month,
    count(*) AS count_of_orders,
    sum(ifnull(o.grand_total, 0)) AS revenue
FROM vehicle_orders o
JOIN cars c ON c.id = o.car_id
JOIN car_models m ON m.id = c.model_id
WHERE o.id NOTNULL AND o.user_id NOTNULL AND m.name_en NOTNULL
GROUP BY ALL
