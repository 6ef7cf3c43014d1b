SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM customers WHERE customer_id NOTNULL GROUP BY ALL
