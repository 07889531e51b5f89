SELECT message_id, date_key, f.user_sk AS old_user_sk, c.user_sk AS new_user_sk
FROM until(fct_messages, '2026-03-08 19:15') f
JOIN (SELECT DISTINCT ON (id) * FROM stg_conversations ORDER BY extracted_at DESC, user_sk DESC) c
    USING (conversation_sk)
WHERE old_user_sk IS DISTINCT FROM new_user_sk
