SELECT id, md5(coalesce(conversation_id, 'unknown_conversation')) AS conversation_sk,
    coalesce(model_id, 'unknown_model') AS model_id, prompt_tokens, completion_tokens, is_error,
    user_prompt IS NOT NULL AS is_user_prompt,
    user_file_url IS NOT NULL AS is_user_uploaded_file,
    model_answer_file_url IS NOT NULL AS is_model_answer_file,
    model_answer_text IS NOT NULL AS is_model_answer_text,
    coalesce(created_at, extracted_at) AS created_at, extracted_at
FROM judged_messages
WHERE reason IS NULL
