SELECT user_sk, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS messages,
    count(DISTINCT conversation_sk) AS conversations, sum(total_tokens)::BIGINT AS total_tokens
FROM (
    SELECT *, count(*) FILTER (created_at >= sent_before + INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_sk ORDER BY created_at) AS session_no
    FROM (
        SELECT *, lag(created_at) OVER (PARTITION BY user_sk ORDER BY created_at) AS sent_before
        FROM fct_messages WHERE user_sk <> md5('unknown_user')
    )
)
GROUP BY user_sk, session_no
