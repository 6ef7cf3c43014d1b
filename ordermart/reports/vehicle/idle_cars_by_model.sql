-- Outer joins keep the names without cars and the cars without orders.
WITH fleet AS (
    SELECT m.name_en, c.id AS car_id, max(o.created_at) AS last_order
    FROM car_models m
    LEFT JOIN cars c ON c.model_id = m.id
    LEFT JOIN vehicle_orders o ON o.car_id = c.id
    WHERE m.name_en NOTNULL
    GROUP BY m.name_en, c.id
)
SELECT
    name_en,
    count(car_id) AS car_count,
    count(car_id) FILTER (last_order ISNULL) AS never_ordered_cars,
    count(car_id) FILTER (last_order::DATE <= (SELECT max(created_at)::DATE - 90 FROM vehicle_orders)) AS idle_cars,
    max(last_order) AS last_order_date
FROM fleet
GROUP BY name_en
