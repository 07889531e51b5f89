SELECT message_id, created_at, f.model_id, prompt_tokens, completion_tokens, total_cost, version_no,
    provider, prompt_price_per_1k, completion_price_per_1k
FROM fct_messages f
LEFT JOIN dim_models v
    ON v.model_id = f.model_id AND valid_from <= created_at AND created_at < valid_to
