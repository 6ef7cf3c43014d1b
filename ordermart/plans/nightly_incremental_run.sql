-- The rows that each night rebuilds, with the starting tables as a night of their own. A table then holds the
-- latest sound row of each key, except for the car models, which are replaced.
WITH nights (run_date, is_start, seen_from, seen_until, window_start, window_end) AS (
    VALUES
        (DATE '2024-12-29', true, TIMESTAMP '-infinity', TIMESTAMP '2024-12-30 02:00',
         TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30'),
        ('2024-12-30', false, '2024-12-30 02:00', '2024-12-31 02:00', '2024-12-25', '2024-12-30 23:59:59.999999'),
        ('2024-12-31', false, '2024-12-31 02:00', 'infinity', '2024-12-26', '2024-12-31 23:59:59.999999')
),
placed AS (FROM nights JOIN vehicle_orders ON loaded_at < seen_until WHERE user_id NOTNULL),
accounts AS (FROM nights JOIN customers ON loaded_at < seen_until WHERE customer_id NOTNULL),
paid AS (
    SELECT run_date, order_id, sum(payment_value) AS worth, bool_or(loaded_at >= seen_from) AS newly_paid
    FROM nights JOIN order_payments ON loaded_at < seen_until
    GROUP BY ALL
),
bought AS (FROM nights JOIN retail_orders ON loaded_at < seen_until LEFT JOIN paid USING (run_date, order_id)),
due AS (
    FROM accounts
    SEMI JOIN (
        SELECT run_date, customer_id FROM accounts WHERE loaded_at >= seen_from
        UNION
        SELECT run_date, customer_id FROM bought
        WHERE newly_paid OR order_purchase_timestamp BETWEEN window_start AND window_end
    ) USING (run_date, customer_id)
),
built (run_date, model_name, row_key, orders, worth) AS (
    SELECT run_date, 'car_model_orders', name_en, count(*), sum(grand_total)
    FROM placed o JOIN cars c ON c.id = car_id JOIN car_models m ON m.id = model_id
    WHERE o.id NOTNULL AND name_en NOTNULL
    GROUP BY ALL
    UNION ALL
    SELECT run_date, 'customer_lifetime_value', user_id::VARCHAR, count(id), sum(grand_total)
    FROM placed
    WHERE created_at NOTNULL
    GROUP BY run_date, user_id
    HAVING bool_or(is_start OR created_at::DATE BETWEEN run_date - 2 AND run_date)
    UNION ALL
    SELECT run_date, 'customer_payment_summary', customer_id, count(DISTINCT order_id), sum(worth)
    FROM due LEFT JOIN bought USING (run_date, customer_id)
    GROUP BY run_date, customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    UNION ALL
    SELECT run_date, 'customer_order_activity', customer_id, count(*), NULL
    FROM due JOIN bought USING (run_date, customer_id)
    WHERE order_id NOTNULL
    GROUP BY run_date, customer_id, ifnull(customer_unique_id, customer_id)
    UNION ALL
    SELECT run_date, 'customer_segments', customer_id, orders, worth
    FROM accounts
    LEFT JOIN (
        SELECT run_date, customer_id, count(DISTINCT order_id) AS orders, sum(worth) AS worth
        FROM bought
        WHERE order_status = 'delivered' AND order_purchase_timestamp BETWEEN window_start AND window_end
        GROUP BY ALL
    ) USING (run_date, customer_id)
),
judged AS (SELECT *, count(*) OVER (PARTITION BY run_date, model_name, row_key) = 1 AS sound FROM built),
published AS (
    SELECT n.run_date, model_name, orders, worth
    FROM nights n
    JOIN judged j ON j.run_date <= n.run_date
    WHERE sound AND (model_name != 'car_model_orders' OR j.run_date = n.run_date)
    QUALIFY j.run_date = max(j.run_date) OVER (PARTITION BY n.run_date, model_name, row_key)
)
SELECT
    run_date,
    model_name,
    count(sound) AS rebuilt_rows,
    count(*) FILTER (NOT sound) AS held_rows,
    count(stored) AS published_rows,
    ifnull(sum(orders), 0)::BIGINT AS published_orders,
    ifnull(sum(worth), 0) AS published_value
FROM (
    SELECT run_date, unnest([
        'car_model_orders', 'customer_lifetime_value', 'customer_payment_summary', 'customer_order_activity',
        'customer_segments'
    ]) AS model_name
    FROM nights
    UNION ALL BY NAME SELECT run_date, model_name, sound FROM judged
    UNION ALL BY NAME SELECT *, true AS stored FROM published
)
WHERE run_date >= '2024-12-30'
GROUP BY ALL
