SELECT
    date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) AS total_rows,
    count(id) AS with_id,
    count(user_id) AS with_user_id,
    count(car_id) AS with_car_id,
    count(grand_total) AS with_grand_total,
    count(created_at) AS with_created_at
FROM vehicle_orders
GROUP BY ALL
