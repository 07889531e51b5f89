SELECT stream_name, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
         ELSE 'number' END AS json_type,
    count(DISTINCT record_id) AS records, min(sync_id) AS first_sync, max(sync_id) AS last_sync,
    CASE stream_name
        WHEN 'messages' THEN field_name IN ('id', 'conversation_id', 'model_id', 'prompt_tokens',
            'completion_tokens', 'is_error', 'user_prompt', 'user_file_url', 'model_answer_text',
            'model_answer_file_url', 'created_at')
        WHEN 'message_reviews'
            THEN field_name IN ('id', 'message_id', 'rating', 'category', 'created_at')
        ELSE false END AS declared
FROM (
    SELECT *, json_type(object, '/' || field_name) AS kind
    FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM feed_objects)
)
GROUP BY ALL
