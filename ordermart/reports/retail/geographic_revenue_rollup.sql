-- One row per customer, rolled up over the address.
WITH homes AS (
    SELECT DISTINCT ON (customer_id) *
    FROM customers
    WHERE customer_id NOTNULL
    ORDER BY loaded_at DESC, customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC,
        customer_state DESC
),
spend AS (
    SELECT customer_id, count(DISTINCT order_id) AS placed, sum(payment_value) AS spent
    FROM retail_orders
    LEFT JOIN order_payments USING (order_id)
    WHERE order_id NOTNULL
    GROUP BY ALL
)
SELECT
    CASE grouping(customer_state, customer_city, customer_zip_code_prefix)
        WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total'
    END AS geo_level,
    customer_state,
    customer_city,
    customer_zip_code_prefix,
    count(*) AS customer_count,
    count(placed) AS buyer_count,
    sum(ifnull(placed, 0))::BIGINT AS count_of_orders,
    sum(ifnull(spent, 0)) AS sum_of_orders
FROM homes
LEFT JOIN spend USING (customer_id)
GROUP BY ROLLUP (customer_state, customer_city, customer_zip_code_prefix)
HAVING customer_count > 0
