-- Batch rows are loaded after all stored rows, so the newest row overall is the one that stays.
SELECT DISTINCT ON (customer_id) *
FROM customers
WHERE customer_id NOTNULL
ORDER BY loaded_at DESC, customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC
