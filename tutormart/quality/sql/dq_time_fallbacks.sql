SELECT relation, id, extracted_at
FROM (
    SELECT 'stg_conversations' AS relation, id, created_at, extracted_at FROM stg_conversations
    UNION ALL SELECT 'stg_messages', id, created_at, extracted_at FROM stg_messages
    UNION ALL SELECT 'stg_models', id, updated_at, extracted_at FROM stg_models
    UNION ALL SELECT 'stg_users', user_id, start_of_newest_plan, extracted_at FROM stg_users
)
WHERE created_at = extracted_at AND extracted_at >= TIMESTAMP '2026-03-14 19:15'
