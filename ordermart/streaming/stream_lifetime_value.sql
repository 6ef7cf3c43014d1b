-- The batch model over all rows.
SELECT
    *,
    percent_rank() OVER by_worth AS life_time_value_percent_rank,
    (sum(life_time_value) OVER recent_users)::DOUBLE / count(*) OVER recent_users AS life_time_value_moving_avg
FROM (
    SELECT user_id, sum(ifnull(grand_total, 0)), count(id), max(created_at)
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
    GROUP BY ALL
) users (user_id, life_time_value, count_of_orders, last_order_date)
WINDOW by_worth AS (ORDER BY life_time_value), recent_users AS (ORDER BY last_order_date, user_id ROWS 29 PRECEDING)
