-- The plain window per user, over distinct orders.
WITH named AS (
    SELECT o.id, o.user_id, o.created_at, o.car_id, min(m.name_en) AS name_en
    FROM vehicle_orders o
    JOIN cars c ON c.id = o.car_id
    JOIN car_models m ON m.id = c.model_id
    WHERE o.id NOTNULL AND o.user_id NOTNULL AND o.created_at NOTNULL AND m.name_en NOTNULL
    GROUP BY ALL
),
moves AS (
    SELECT user_id, name_en AS from_name, lead(name_en) OVER (PARTITION BY user_id ORDER BY created_at, id,
        car_id) AS to_name
    FROM named
)
SELECT
    from_name,
    to_name,
    count(*) AS move_count,
    count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_name) AS move_share
FROM moves
WHERE to_name NOTNULL
GROUP BY from_name, to_name
