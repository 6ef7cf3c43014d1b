-- The second run replaces every row, so the first shows only in the previous segment.
WITH tiers (segment, fewest) AS (VALUES ('High Value', 5), ('Medium Value', 2), ('Low Value', 1), ('No Orders', 0)),
delivered AS (SELECT *, order_purchase_timestamp::DATE AS bought FROM retail_orders WHERE order_status = 'delivered'),
first_run AS (
    SELECT c.customer_id, count(DISTINCT o.order_id) AS placed
    FROM customers c
    LEFT JOIN delivered o
        ON o.customer_id = c.customer_id
       AND o.loaded_at < TIMESTAMP '2024-12-01'
       AND o.bought BETWEEN DATE '2024-10-27' AND DATE '2024-11-30'
    WHERE c.loaded_at < TIMESTAMP '2024-12-01'
    GROUP BY ALL
),
second_run AS (
    SELECT c.customer_id, count(DISTINCT o.order_id) AS placed, sum(ifnull(p.payment_value, 0)) AS paid
    FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id NOTNULL) c
    LEFT JOIN delivered o ON o.customer_id = c.customer_id AND o.bought BETWEEN DATE '2024-11-26' AND DATE '2024-12-31'
    LEFT JOIN order_payments p ON p.order_id = o.order_id
    GROUP BY ALL
)
SELECT
    customer_id,
    s.placed AS count_of_orders,
    s.paid AS sum_of_orders,
    (SELECT arg_max(segment, fewest) FROM tiers WHERE fewest <= s.placed) AS customer_segment,
    (SELECT arg_max(segment, fewest) FROM tiers WHERE fewest <= f.placed) AS previous_segment
FROM second_run s
LEFT JOIN first_run f USING (customer_id)
