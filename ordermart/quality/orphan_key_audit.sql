-- Each child row counts its parents.
WITH children AS (
    SELECT 'vehicle_orders.car_id' AS link_name, car_id::VARCHAR AS link_key FROM vehicle_orders
    UNION ALL SELECT 'cars.model_id', model_id::VARCHAR FROM cars
    UNION ALL SELECT 'retail_orders.customer_id', customer_id FROM retail_orders
    UNION ALL SELECT 'order_payments.order_id', order_id FROM order_payments
),
parents AS (
    SELECT 'vehicle_orders.car_id' AS link_name, id::VARCHAR AS link_key FROM cars
    UNION ALL SELECT 'cars.model_id', id::VARCHAR FROM car_models
    UNION ALL SELECT 'retail_orders.customer_id', customer_id FROM customers
    UNION ALL SELECT 'order_payments.order_id', order_id FROM retail_orders
),
matched AS (
    SELECT *, (SELECT count(*) FROM parents p WHERE p.link_name = c.link_name AND p.link_key = c.link_key) AS found
    FROM children c
),
childless AS (SELECT * FROM parents ANTI JOIN children USING (link_name, link_key))
SELECT
    links.link_name,
    count(found) AS child_rows,
    count(found) - count(link_key) AS null_rows,
    count(link_key) FILTER (found = 0) AS orphan_rows,
    count(DISTINCT link_key) FILTER (found = 0) AS orphan_keys,
    count(link_key) FILTER (found > 1) AS multiplied_rows,
    (SELECT count(DISTINCT x.link_key) FROM childless x WHERE x.link_name = links.link_name) AS childless_keys
FROM (
    VALUES ('vehicle_orders.car_id'), ('cars.model_id'), ('retail_orders.customer_id'), ('order_payments.order_id')
) links (link_name)
LEFT JOIN matched ON matched.link_name = links.link_name
GROUP BY links.link_name
