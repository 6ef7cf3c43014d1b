SELECT *
FROM retail_orders
WHERE customer_id NOTNULL
  AND order_status = 'delivered'
  AND order_purchase_timestamp BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
