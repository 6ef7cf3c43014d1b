-- A user's rank less one is the number of users who are strictly worse.
WITH users AS (
    SELECT
        user_id,
        (max(max(created_at)::DATE) OVER () - max(created_at)::DATE)::INTEGER AS recency_days,
        count(id) AS count_of_orders,
        sum(ifnull(grand_total, 0)) AS life_time_value
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY count_of_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY life_time_value) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM users
