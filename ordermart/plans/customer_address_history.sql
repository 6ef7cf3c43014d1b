-- One row per customer and load, then only the rows at which the address changes.
WITH loads AS (
    SELECT DISTINCT ON (customer_id, loaded_at) *, [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM customers
    WHERE customer_id NOTNULL
    ORDER BY customer_unique_id DESC, customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC
),
moves AS (
    SELECT * FROM loads QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT
    customer_id,
    row_number() OVER in_time AS version_number,
    customer_zip_code_prefix,
    customer_city,
    customer_state,
    loaded_at AS valid_from,
    lead(loaded_at) OVER in_time AS valid_to
FROM moves
WINDOW in_time AS (PARTITION BY customer_id ORDER BY loaded_at)
