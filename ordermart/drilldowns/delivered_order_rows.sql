SELECT * FROM retail_orders WHERE customer_id NOTNULL AND order_status = 'delivered'
