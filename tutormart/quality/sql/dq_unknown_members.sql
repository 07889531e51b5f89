SELECT date_key, count(*) AS messages,
    count(*) FILTER (conversation_sk = md5('unknown_conversation')) AS unknown_conversation,
    count(*) FILTER (user_sk = md5('unknown_user')) AS unknown_user,
    count(*) FILTER (model_id = 'unknown_model') AS unknown_model,
    count(*) - count(user_sk) AS missing_conversation
FROM fct_messages
GROUP BY date_key
