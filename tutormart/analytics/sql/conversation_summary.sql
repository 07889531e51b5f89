SELECT conversation_sk, user_sk, count(*) AS messages, sum(total_tokens)::BIGINT AS total_tokens,
    sum(total_cost)::DOUBLE AS total_cost, min(created_at) AS first_at, max(created_at) AS last_at,
    first(model_id ORDER BY created_at, message_id) AS first_model,
    count(*) FILTER (model_id <> model_before) AS model_switches,
    last(is_error ORDER BY created_at, message_id) AS ended_in_error
FROM (
    SELECT *, lag(model_id)
        OVER (PARTITION BY conversation_sk ORDER BY created_at, message_id) AS model_before
    FROM exact_fact
)
WHERE conversation_sk <> md5('unknown_conversation')
GROUP BY conversation_sk, user_sk
