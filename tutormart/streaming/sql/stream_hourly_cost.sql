SELECT date_trunc('hour', created_at) AS hour_start, model_id, count(*) AS messages,
    count(*) FILTER (is_error) AS errors, sum(total_tokens)::BIGINT AS total_tokens,
    sum(total_cost)::DOUBLE AS total_cost
FROM exact_fact
GROUP BY ALL
