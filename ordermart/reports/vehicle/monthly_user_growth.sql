-- Each month's users are matched with those of the month before.
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS order_month
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
),
matched AS (
    SELECT order_month, is_first, was_active
    FROM (SELECT *, order_month = min(order_month) OVER (PARTITION BY user_id) AS is_first FROM active)
    FULL JOIN (SELECT user_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS was_active FROM active)
        USING (user_id, order_month)
)
SELECT
    order_month,
    count(is_first) AS active_users,
    count(*) FILTER (is_first) AS new_users,
    count(is_first) FILTER (was_active) AS retained_users,
    count(*) FILTER (NOT is_first AND was_active ISNULL) AS returning_users,
    count(was_active) FILTER (is_first ISNULL) AS lapsed_users
FROM (SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM active)
LEFT JOIN matched USING (order_month)
GROUP BY ALL
