-- Each order row counts the pairs of car and model rows that it reaches.
WITH weighted AS (
    SELECT
        date_trunc('month', created_at)::DATE AS order_month,
        ifnull(grand_total, 0)::DECIMAL(30, 2) AS amount,
        user_id NOTNULL AND created_at NOTNULL AS for_user,
        if(o.id ISNULL OR user_id ISNULL, 0, (
            SELECT count(m.name_en) FROM cars c JOIN car_models m ON m.id = c.model_id WHERE c.id = o.car_id
        )) AS weight
    FROM vehicle_orders o
)
SELECT
    order_month,
    sum(amount) AS source_total,
    sum(if(for_user, amount, 0)) AS user_model_total,
    sum(amount * weight) AS car_model_total,
    sum(if(for_user AND weight = 0, amount, 0)) AS only_user_model,
    sum(if(NOT for_user AND weight > 0, amount, 0)) AS only_car_model,
    sum(amount * greatest(weight - 1, 0)) AS double_counted
FROM weighted
GROUP BY ALL
