SELECT coalesce(newest_plan_type, 'unknown_plan_type') AS plan_type,
    count(DISTINCT nullif(user_id, 'unknown_user')) AS users,
    count(DISTINCT nullif(user_id, 'unknown_user')) FILTER (message_id IS NOT NULL) AS active_users,
    count(message_id) AS messages, coalesce(sum(f.total_tokens), 0)::BIGINT AS total_tokens,
    coalesce(sum(total_cost), 0)::DOUBLE AS total_cost, avg(f.total_tokens) AS tokens_per_message
FROM dim_users FULL JOIN exact_fact f USING (user_sk)
GROUP BY ALL
