-- Every combination of an order, a car and a named model counts once.
SELECT row_number() OVER (ORDER BY name_en) AS id, *
FROM (
    SELECT m.name_en, count(*) AS count_of_orders, sum(ifnull(o.grand_total, 0)) AS life_time_value
    FROM vehicle_orders o
    JOIN cars c ON c.id = o.car_id
    JOIN car_models m ON m.id = c.model_id
    WHERE o.id NOTNULL AND o.user_id NOTNULL AND m.name_en NOTNULL
    GROUP BY ALL
)
