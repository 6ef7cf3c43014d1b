SELECT DISTINCT ON (customer_id) customer_id, ifnull(customer_unique_id, customer_id) AS user_id
FROM customers
WHERE customer_id NOTNULL
ORDER BY loaded_at DESC, customer_unique_id DESC
