-- All rows at once, split by their own lateness.
SELECT
    created_at::DATE AS order_date,
    count(id) FILTER (NOT late) AS count_of_orders,
    ifnull(sum(grand_total) FILTER (NOT late), 0) AS revenue,
    count(*) FILTER (late) AS late_rows,
    ifnull(sum(grand_total) FILTER (late), 0) AS late_value
FROM (SELECT *, loaded_at::DATE > created_at::DATE + 2 AS late FROM vehicle_orders)
WHERE user_id NOTNULL AND created_at NOTNULL
GROUP BY ALL
