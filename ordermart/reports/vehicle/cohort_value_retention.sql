-- Orders are joined to a full grid of cohorts and months.
WITH used AS (
    SELECT *, date_trunc('month', created_at)::DATE AS order_month,
        min(order_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM vehicle_orders
    WHERE user_id NOTNULL AND created_at NOTNULL
),
grid AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT max(order_month) FROM used),
        INTERVAL 1 MONTH))::DATE AS order_month
    FROM (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM used GROUP BY ALL)
),
cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_month)::INTEGER AS month_index,
        cohort_size,
        count(DISTINCT user_id) AS active_users,
        active_users / cohort_size AS retention,
        sum(ifnull(grand_total, 0)) AS revenue
    FROM grid
    LEFT JOIN used USING (cohort_month, order_month)
    GROUP BY cohort_month, order_month, cohort_size
)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_index))::DOUBLE / cohort_size AS value_per_user
FROM cells
