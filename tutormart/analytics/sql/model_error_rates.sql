SELECT week_start_date, model_id, count(*) AS messages, count(*) FILTER (is_error) AS errors,
    errors / messages AS error_rate,
    coalesce(sum(total_cost) FILTER (is_error), 0)::DOUBLE AS error_cost,
    rank() OVER (PARTITION BY week_start_date ORDER BY error_rate DESC)::INT AS error_rank
FROM dated_fact
GROUP BY week_start_date, model_id
