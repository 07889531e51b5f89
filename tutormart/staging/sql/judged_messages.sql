-- Every raw message with the reason for rejecting it, if there is one.
SELECT *,
    CASE WHEN id IS NULL THEN 'null_id'
         WHEN is_error IS NULL THEN 'null_is_error'
         WHEN coalesce(prompt_tokens, 0) < 1 THEN 'bad_prompt_tokens'
         WHEN coalesce(completion_tokens, -1) < 0 THEN 'bad_completion_tokens'
         WHEN is_error = (coalesce(model_answer_text, model_answer_file_url) IS NOT NULL)
             THEN if(is_error, 'error_with_answer', 'success_without_answer')
    END AS reason
FROM raw_messages
