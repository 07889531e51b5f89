-- The fact with decimal costs, the model each message named and the version that priced it.
WITH message AS (
    SELECT DISTINCT ON (id) * FROM stg_messages m ORDER BY extracted_at DESC, m DESC
), conversation AS (
    SELECT DISTINCT ON (id) * FROM stg_conversations c ORDER BY extracted_at DESC, c DESC
)
SELECT m.id AS message_id, strftime(m.created_at, '%Y%m%d')::INT AS date_key, m.conversation_sk,
    c.user_sk, coalesce(v.model_id, 'unknown_model') AS model_id,
    coalesce(v.model_sk, md5('unknown_model')) AS model_sk,
    is_error, is_user_prompt, is_user_uploaded_file, is_model_answer_file, is_model_answer_text,
    prompt_tokens,
    coalesce(prompt_price_per_1k::DECIMAL(24, 5) * 0.001 * prompt_tokens, 0) AS prompt_cost,
    completion_tokens,
    coalesce(completion_price_per_1k::DECIMAL(24, 5) * 0.001 * completion_tokens, 0)
        AS completion_cost,
    prompt_tokens::BIGINT + completion_tokens AS total_tokens,
    prompt_cost + completion_cost AS total_cost,
    r.rating AS message_rating, r.review_category AS message_review_category, m.created_at,
    m.model_id AS sent_model_id, coalesce(v.version_no, 1) AS version_no
FROM message m
LEFT JOIN conversation c USING (conversation_sk)
LEFT JOIN stg_message_reviews r ON r.message_id = m.id
LEFT JOIN dim_models v
    ON v.model_id = m.model_id AND v.valid_from <= m.created_at AND m.created_at < v.valid_to
