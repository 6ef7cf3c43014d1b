-- The final table knows all orders of refreshed users, and of the others those loaded before the interval.
WITH marked AS (
    SELECT *, max(created_at) OVER (PARTITION BY user_id) >= TIMESTAMP '2024-11-29' AS refreshed
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
),
kept AS (
    SELECT user_id, refreshed, sum(ifnull(grand_total, 0)) AS worth, count(id) AS placed, max(created_at) AS latest
    FROM marked
    WHERE refreshed OR loaded_at < TIMESTAMP '2024-12-01'
    GROUP BY ALL
)
SELECT
    user_id,
    worth AS life_time_value,
    placed AS count_of_orders,
    latest AS last_order_date,
    percent_rank() OVER (ORDER BY worth) AS life_time_value_percent_rank,
    (sum(worth) OVER recent_users)::DOUBLE / count(*) OVER recent_users AS life_time_value_moving_avg,
    refreshed
FROM kept
WINDOW recent_users AS (ORDER BY latest, user_id ROWS 29 PRECEDING)
