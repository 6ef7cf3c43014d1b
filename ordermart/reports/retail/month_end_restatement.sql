-- Works out every close from scratch. A month without loads changes nothing and needs no close.
WITH closes AS (
    SELECT date_trunc('month', loaded_at)::DATE AS close_month FROM retail_orders
    UNION
    SELECT date_trunc('month', loaded_at)::DATE FROM order_payments
),
seen AS (
    SELECT close_month, order_id, order_status, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM closes
    JOIN retail_orders ON date_trunc('month', loaded_at) <= close_month
    WHERE order_id NOTNULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY close_month, order_id
        ORDER BY loaded_at DESC, order_delivered_customer_date DESC, order_approved_at DESC,
                 order_purchase_timestamp DESC, order_status DESC
    )
),
closed AS (
    SELECT months.purchase_month, closes.close_month, count(DISTINCT s.order_id) AS count_of_orders,
           ifnull(sum(payment_value), 0) AS sum_of_orders
    FROM (SELECT DISTINCT purchase_month FROM seen) months
    CROSS JOIN closes
    LEFT JOIN seen s
        ON s.purchase_month = months.purchase_month AND s.close_month = closes.close_month
        AND order_status = 'delivered'
    LEFT JOIN order_payments p ON p.order_id = s.order_id AND date_trunc('month', p.loaded_at) <= s.close_month
    GROUP BY ALL
)
SELECT
    *,
    count_of_orders - lag(count_of_orders, 1, 0) OVER by_close AS order_change,
    sum_of_orders - lag(sum_of_orders, 1, 0) OVER by_close AS value_change
FROM closed
WINDOW by_close AS (PARTITION BY purchase_month ORDER BY close_month)
QUALIFY order_change != 0 OR value_change != 0
