SELECT DISTINCT ON (customer_id, loaded_at) *,
    dense_rank() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) AS load_rank
FROM customers
WHERE customer_id NOTNULL
ORDER BY customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC
