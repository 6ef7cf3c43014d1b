-- Running figures over single orders; all orders of a month are peers and share the month's closing figures.
WITH closing AS (
    SELECT DISTINCT
        user_id,
        order_month,
        sum(ifnull(grand_total, 0)) OVER so_far AS life_time_value,
        count(id) OVER so_far AS count_of_orders
    FROM (SELECT *, date_trunc('month', created_at)::DATE AS order_month FROM vehicle_orders)
    WHERE user_id NOTNULL AND created_at NOTNULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY order_month)
)
SELECT
    *,
    lag(life_time_value) OVER months AS life_time_value_lag_1,
    lag(count_of_orders) OVER months AS count_of_orders_lag_1,
    percent_rank() OVER (PARTITION BY order_month ORDER BY life_time_value) AS life_time_value_percent_rank
FROM closing
WINDOW months AS (PARTITION BY user_id ORDER BY order_month)
