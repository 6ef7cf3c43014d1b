-- Forms every pair of names of every user, which the job avoids.
WITH tried AS (
    SELECT *, count(*) OVER (PARTITION BY name_en) AS users
    FROM (
        SELECT DISTINCT o.user_id, m.name_en
        FROM vehicle_orders o
        JOIN cars c ON c.id = o.car_id
        JOIN car_models m ON m.id = c.model_id
        WHERE o.id NOTNULL AND o.user_id NOTNULL AND m.name_en NOTNULL
    )
)
SELECT *, shared_users * (SELECT count(DISTINCT user_id) FROM tried) / (users_a * users_b) AS lift
FROM (
    SELECT a.name_en AS name_a, b.name_en AS name_b, count(*) AS shared_users, a.users AS users_a, b.users AS users_b
    FROM tried a
    JOIN tried b ON a.user_id = b.user_id AND a.name_en < b.name_en
    GROUP BY ALL
)
WHERE shared_users >= 5
