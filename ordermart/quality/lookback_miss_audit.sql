-- Tries each of the three runs whose lookback covers an order.
WITH used AS (SELECT * FROM vehicle_orders WHERE user_id NOTNULL AND created_at NOTNULL),
refreshes AS (
    SELECT user_id, max(run_day) AS last_refresh_date
    FROM (SELECT *, created_at::DATE + unnest([0, 1, 2]) AS run_day FROM used)
    WHERE run_day <= DATE '2024-12-31' AND loaded_at < run_day + INTERVAL 26 HOUR
    GROUP BY ALL
)
SELECT
    user_id,
    last_refresh_date,
    count(*) AS missed_rows,
    sum(ifnull(grand_total, 0)) AS missed_value,
    min(created_at) AS oldest_missed_at
FROM used
LEFT JOIN refreshes USING (user_id)
WHERE last_refresh_date ISNULL OR loaded_at >= last_refresh_date + INTERVAL 26 HOUR
GROUP BY ALL
