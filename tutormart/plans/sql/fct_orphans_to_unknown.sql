SELECT message_id,
    if(repair = 'conversation', md5('unknown_conversation'), conversation_sk) AS conversation_sk,
    if(repair = 'none', user_sk, md5('unknown_user')) AS user_sk, repair
FROM (
    SELECT *,
        CASE WHEN conversation_sk NOT IN (SELECT conversation_sk FROM stg_conversations)
                 THEN 'conversation'
             WHEN user_sk NOT IN (SELECT user_sk FROM stg_users) THEN 'user'
             ELSE 'none' END AS repair
    FROM fct_messages
)
