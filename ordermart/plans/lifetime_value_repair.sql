-- After the repair all figures equal a full rebuild.
SELECT
    user_id,
    sum(ifnull(grand_total, 0)) AS life_time_value,
    count(id) AS count_of_orders,
    max(created_at) AS last_order_date,
    percent_rank() OVER (ORDER BY life_time_value) AS life_time_value_percent_rank,
    (sum(life_time_value) OVER recent_users)::DOUBLE / count(*) OVER recent_users AS life_time_value_moving_avg,
    sum(ifnull(grand_total, 0)) FILTER (loaded_at < TIMESTAMP '2024-12-01') AS previous_value,
    CASE WHEN last_order_date >= TIMESTAMP '2024-11-29' THEN 'lookback'
         WHEN max(loaded_at) >= TIMESTAMP '2024-12-01' THEN 'late' ELSE 'kept' END AS refresh_reason
FROM vehicle_orders
WHERE user_id NOTNULL AND created_at NOTNULL
GROUP BY user_id
WINDOW recent_users AS (ORDER BY max(created_at), user_id ROWS 29 PRECEDING)
