-- The full ranking is joined to itself one month on.
WITH totals AS (
    SELECT
        date_trunc('month', o.created_at)::DATE AS order_month,
        m.name_en,
        count(*) AS count_of_orders,
        sum(ifnull(o.grand_total, 0)) AS revenue
    FROM vehicle_orders o
    JOIN cars c ON c.id = o.car_id
    JOIN car_models m ON m.id = c.model_id
    WHERE o.id NOTNULL AND o.user_id NOTNULL AND o.created_at NOTNULL AND m.name_en NOTNULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        order_month,
        (row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, name_en))::INTEGER AS month_rank,
        name_en,
        count_of_orders,
        revenue,
        revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_month), 0) AS revenue_share
    FROM totals
)
SELECT r.*, earlier.month_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.name_en = r.name_en AND earlier.order_month + INTERVAL 1 MONTH = r.order_month
WHERE r.month_rank <= 10
