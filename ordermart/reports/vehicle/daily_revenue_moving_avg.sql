-- Orders are joined to a full calendar.
WITH used AS (SELECT *, created_at::DATE AS order_date FROM vehicle_orders WHERE user_id NOTNULL
    AND created_at NOTNULL),
daily AS (
    SELECT order_date, count(id) AS count_of_orders, sum(ifnull(grand_total, 0)) AS revenue
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
        FROM used)
    LEFT JOIN used USING (order_date)
    GROUP BY ALL
)
SELECT
    *,
    avg(revenue) OVER (ORDER BY order_date RANGE INTERVAL 29 DAY PRECEDING) AS revenue_moving_avg,
    lag(revenue) OVER (ORDER BY order_date) AS revenue_lag_1
FROM daily
