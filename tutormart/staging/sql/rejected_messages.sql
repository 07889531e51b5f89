SELECT id, conversation_id, model_id, created_at, extracted_at, reason
FROM judged_messages
WHERE reason IS NOT NULL
