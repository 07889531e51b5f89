SELECT id, md5(id) AS conversation_sk, md5(coalesce(user_id::VARCHAR, 'unknown_user')) AS user_sk,
    coalesce(created_at, extracted_at) AS created_at, extracted_at
FROM (
    SELECT id, user_id, created_at, extracted_at FROM raw_conversations WHERE id IS NOT NULL
    UNION ALL
    VALUES ('unknown_conversation', NULL, TIMESTAMP '1900-01-01', TIMESTAMP '1900-01-01 00:00:01')
)
