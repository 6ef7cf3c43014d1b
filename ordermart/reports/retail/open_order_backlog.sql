-- Tests every order against every day since it opened, which the job avoids.
WITH spans AS (
    SELECT min(order_purchase_timestamp)::DATE AS opens,
        ifnull(min(order_delivered_customer_date)::DATE, 'infinity') AS closes
    FROM retail_orders
    WHERE order_id NOTNULL
    GROUP BY order_id
    HAVING opens NOTNULL AND count(*) FILTER (order_status IN ('canceled', 'unavailable')) = 0
)
SELECT
    backlog_date,
    count(*) FILTER (opens = backlog_date) AS opened_orders,
    count(*) FILTER (closes > backlog_date) AS open_orders,
    count(*) FILTER (closes > backlog_date AND backlog_date - opens > 30) AS overdue_orders
FROM (SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS backlog_date FROM spans)
JOIN spans ON opens <= backlog_date
GROUP BY ALL
