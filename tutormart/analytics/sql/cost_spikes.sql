WITH days AS (
    SELECT model_id, date_day, count(*) AS messages, sum(total_cost)::DECIMAL(30, 9) AS cost
    FROM dated_fact GROUP BY ALL
)
SELECT d.model_id, d.date_day, d.messages, d.cost::DOUBLE AS day_cost,
    median(earlier.cost)::DOUBLE AS usual_cost
FROM days d
JOIN days earlier
    ON earlier.model_id = d.model_id AND d.date_day - earlier.date_day BETWEEN 1 AND 14
GROUP BY d.model_id, d.date_day, d.messages, d.cost
HAVING count(*) >= 3 AND median(earlier.cost) > 0 AND d.cost > 3 * median(earlier.cost)
