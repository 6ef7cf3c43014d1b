-- All users in one sorted list.
WITH users AS (
    SELECT user_id, sum(ifnull(grand_total, 0)) AS worth
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
    GROUP BY ALL
),
placed AS (SELECT worth, row_number() OVER (ORDER BY worth DESC, user_id) AS place, count(*) OVER () AS n FROM users)
SELECT
    top_percent,
    count(*) AS user_count,
    min(worth) AS min_value,
    max(worth) AS max_value,
    sum(worth) AS total_value,
    (sum(sum(worth)) OVER (ORDER BY top_percent))::DOUBLE / nullif(sum(sum(worth)) OVER (), 0) AS cumulative_share
FROM (SELECT worth, ((100 * place + n - 1) // n)::INTEGER AS top_percent FROM placed)
GROUP BY top_percent
