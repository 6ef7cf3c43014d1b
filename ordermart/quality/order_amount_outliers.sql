-- The median is picked from the sorted list of each model's totals.
WITH used AS (
    SELECT o.id AS order_id, user_id, model_id, grand_total
    FROM vehicle_orders o
    JOIN (SELECT id, min(model_id) AS model_id FROM cars GROUP BY ALL) c ON c.id = o.car_id
    WHERE grand_total > 0
),
medians AS (SELECT model_id, list_sort(list(grand_total))[(count(*) + 1) // 2] AS median_total FROM used GROUP BY ALL)
SELECT used.*, median_total
FROM used
JOIN medians USING (model_id)
WHERE grand_total > 10 * median_total::DECIMAL(30, 2)
