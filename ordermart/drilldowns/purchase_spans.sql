SELECT customer_id, count(*) AS count_of_orders, min(bought_at) AS first_order_date, max(bought_at) AS last_order_date
FROM (SELECT *, order_purchase_timestamp AS bought_at FROM retail_orders)
WHERE order_id NOTNULL AND customer_id NOTNULL
GROUP BY ALL
