SELECT object ->> 'id' AS id, object ->> 'conversation_id' AS conversation_id,
    object ->> 'model_id' AS model_id,
    try_cast(object ->> 'prompt_tokens' AS INT) AS prompt_tokens,
    try_cast(object ->> 'completion_tokens' AS INT) AS completion_tokens,
    try_cast(object ->> 'is_error' AS BOOLEAN) AS is_error,
    object ->> 'user_prompt' AS user_prompt, object ->> 'user_file_url' AS user_file_url,
    object ->> 'model_answer_text' AS model_answer_text,
    object ->> 'model_answer_file_url' AS model_answer_file_url, created_at, extracted_at
FROM feed_objects
WHERE stream_name = 'messages'
