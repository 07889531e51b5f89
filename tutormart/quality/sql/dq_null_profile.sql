WITH declared (source_name, text_columns, other_columns) AS (
    VALUES ('raw_messages', ['id', 'conversation_id', 'model_id', 'user_prompt', 'user_file_url',
            'model_answer_text', 'model_answer_file_url'],
            ['prompt_tokens', 'completion_tokens', 'is_error', 'created_at']),
        ('raw_conversations', ['id'], ['user_id', 'created_at']),
        ('raw_message_reviews', ['message_id', 'rating', 'category'], ['id', 'created_at']),
        ('raw_app_reviews', [], ['id', 'user_id', 'rating', 'created_at']),
        ('raw_user_subscriptions', ['plan_id'], ['id', 'user_id', 'start_time', 'end_time'])
), records (source_name, record) AS (
    SELECT 'raw_messages', to_json(t) FROM raw_messages t
    UNION ALL SELECT 'raw_conversations', to_json(t) FROM raw_conversations t
    UNION ALL SELECT 'raw_message_reviews', to_json(t) FROM raw_message_reviews t
    UNION ALL SELECT 'raw_app_reviews', to_json(t) FROM raw_app_reviews t
    UNION ALL SELECT 'raw_user_subscriptions', to_json(t) FROM raw_user_subscriptions t
), cells AS (
    SELECT source_name, column_name, list_contains(text_columns, column_name) AS is_text, record,
        record ->> column_name AS value
    FROM (
        SELECT *, unnest(text_columns || other_columns || ['extracted_at']) AS column_name
        FROM declared
    )
    LEFT JOIN records USING (source_name)
)
SELECT source_name, column_name, count(record) AS row_count, row_count - count(value) AS null_rows,
    null_rows / nullif(row_count, 0) AS null_share,
    if(is_text, count(*) FILTER (regexp_full_match(value, '[ \t\r\n]*')), NULL) AS blank_rows,
    if(is_text, max(length(value)), NULL)::INT AS max_length
FROM cells
GROUP BY source_name, column_name, is_text
