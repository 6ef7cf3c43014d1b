-- Compares the sorted list of an order's numbers with the list 1, 2, 3...
WITH listed AS (
    SELECT
        order_id,
        count(*) AS payment_rows,
        ifnull(list(payment_sequential ORDER BY payment_sequential) FILTER (payment_sequential >= 1), []) AS numbers
    FROM order_payments
    WHERE order_id NOTNULL
    GROUP BY ALL
)
SELECT
    order_id,
    payment_rows,
    payment_rows - len(numbers) AS invalid_rows,
    len(numbers) - len(list_distinct(numbers)) AS repeated_rows,
    ifnull(list_max(numbers), 0) - len(list_distinct(numbers)) AS missing_numbers,
    list_position([n = place FOR n, place IN list_sort(list_distinct(numbers))], false)::INTEGER AS first_missing
FROM listed
WHERE numbers <> generate_series(1, payment_rows)
