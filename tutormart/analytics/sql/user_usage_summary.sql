SELECT user_sk, count(message_id) AS messages, count(DISTINCT conversation_sk) AS conversations,
    count(DISTINCT date_key) AS active_days,
    count(*) FILTER (message_rating IN ('dislike', '1_star')) AS negative_reviews,
    coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
    coalesce(sum(total_cost), 0)::DOUBLE AS total_cost,
    min(created_at) AS first_at, max(created_at) AS last_at,
    first(model_id ORDER BY on_model DESC, model_id) AS top_model
FROM stg_users
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY user_sk, model_id) AS on_model FROM exact_fact)
    USING (user_sk)
GROUP BY user_sk
