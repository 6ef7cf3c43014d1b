-- A row is published if no row of its load lacks an audited column.
SELECT
    loaded_at::DATE AS load_date,
    count(DISTINCT loaded_at) FILTER (sound) AS published_loads,
    count(DISTINCT loaded_at) FILTER (NOT sound) AS held_loads,
    count(*) FILTER (sound) AS published_rows,
    count(*) FILTER (NOT sound) AS held_rows,
    ifnull(sum(grand_total) FILTER (sound), 0) AS published_value
FROM (
    SELECT *, bool_and(id NOTNULL AND user_id NOTNULL AND car_id NOTNULL AND created_at NOTNULL)
                  OVER (PARTITION BY loaded_at) AS sound
    FROM vehicle_orders
)
GROUP BY ALL
