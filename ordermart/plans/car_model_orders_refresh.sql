-- A name had an id after the first run if any of its orders was loaded by then.
SELECT
    row_number() OVER (ORDER BY name_en) AS id,
    * EXCLUDE (was_there),
    CASE WHEN was_there THEN row_number() OVER (PARTITION BY was_there ORDER BY name_en) END AS previous_id
FROM (
    SELECT
        m.name_en,
        count(*) AS count_of_orders,
        sum(ifnull(o.grand_total, 0)) AS life_time_value,
        min(o.loaded_at) < TIMESTAMP '2024-12-01' AS was_there
    FROM vehicle_orders o
    JOIN cars c ON c.id = o.car_id
    JOIN car_models m ON m.id = c.model_id
    WHERE o.id NOTNULL AND o.user_id NOTNULL AND m.name_en NOTNULL
    GROUP BY m.name_en
)
