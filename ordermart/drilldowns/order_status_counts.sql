SELECT order_status, count(*) AS order_rows FROM retail_orders GROUP BY ALL
