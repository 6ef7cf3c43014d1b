-- Works on the sorted list of each user's order dates.
WITH users AS (
    SELECT list_sort(list(DISTINCT created_at::DATE)) AS days, max(max(created_at)::DATE) OVER () AS latest
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
    GROUP BY user_id
),
waits AS (SELECT (ifnull(days[2], latest) - days[1])::INTEGER AS wait_days, len(days) > 1 AS came_back FROM users),
steps AS (
    SELECT
        wait_days,
        (sum(count(*)) OVER (ORDER BY wait_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (came_back) AS repeated_users,
        count(*) FILTER (NOT came_back) AS censored_users
    FROM waits
    GROUP BY wait_days
)
SELECT *, product(1 - repeated_users / at_risk) OVER (ORDER BY wait_days) AS share_waiting
FROM steps
