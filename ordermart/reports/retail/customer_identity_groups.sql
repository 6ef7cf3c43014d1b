-- The full transitive closure of the links between accounts.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM customers a
    JOIN customers b USING (customer_unique_id)
    WHERE a.customer_id <> b.customer_id
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers WHERE customer_id NOTNULL
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
),
members AS (SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id),
placed AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders
    FROM members
    LEFT JOIN retail_orders USING (customer_id)
    GROUP BY group_id
)
SELECT members.*, group_orders
FROM members
JOIN placed USING (group_id)
