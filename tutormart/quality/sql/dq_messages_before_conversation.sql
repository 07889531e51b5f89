SELECT m.id AS message_id, m.created_at, m.extracted_at, c.created_at AS conversation_created_at
FROM stg_messages m JOIN stg_conversations c USING (conversation_sk)
WHERE m.created_at < c.created_at AND c.id <> 'unknown_conversation'
