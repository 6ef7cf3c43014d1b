-- The weight is the number of ways from a car to a name.
SELECT c.id AS car_id, m.name_en, count(*) AS weight
FROM cars c
JOIN car_models m ON m.id = c.model_id
WHERE c.id NOTNULL AND m.name_en NOTNULL
GROUP BY ALL
