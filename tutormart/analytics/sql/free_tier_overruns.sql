SELECT user_sk, created_at::DATE AS date_day, sum(total_tokens)::BIGINT AS day_tokens,
    first(message_id ORDER BY created_at, message_id) FILTER (used > 10000) AS crossing_message_id,
    min(created_at) FILTER (used > 10000) AS crossed_at,
    count(*) FILTER (used > 10000) AS messages_over
FROM (
    SELECT *, sum(total_tokens)
        OVER (PARTITION BY user_sk, created_at::DATE ORDER BY created_at, message_id) AS used
    FROM fact_with_plan WHERE plan_id = 'plan_free'
)
GROUP BY user_sk, date_day
HAVING day_tokens > 10000
