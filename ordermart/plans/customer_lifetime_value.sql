-- The plain windows that the job spreads over slices.
SELECT
    user_id,
    worth AS life_time_value,
    placed AS count_of_orders,
    percent_rank() OVER by_worth AS life_time_value_percent_rank,
    (sum(worth) OVER recent_users)::DOUBLE / count(*) OVER recent_users AS life_time_value_moving_avg,
    NULL::DECIMAL(38, 2) AS life_time_value_lag_1,
    NULL::BIGINT AS count_of_orders_lag_1
FROM (
    SELECT user_id, sum(ifnull(grand_total, 0)) AS worth, count(id) AS placed, max(created_at) AS latest
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
    GROUP BY ALL
)
WINDOW by_worth AS (ORDER BY worth), recent_users AS (ORDER BY latest, user_id ROWS 29 PRECEDING)
