-- The plain window per user. Places are fixed first, so that all figures agree on the order of ties.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id NULLS FIRST,
        grand_total NULLS FIRST) AS place
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY place DESC) AS order_rank,
    id AS order_id,
    created_at,
    grand_total,
    lag(grand_total) OVER in_order AS previous_total,
    lag(created_at) OVER in_order AS previous_created_at,
    sum(ifnull(grand_total, 0)) OVER in_order AS value_to_date
FROM placed
WINDOW in_order AS (PARTITION BY user_id ORDER BY place)
