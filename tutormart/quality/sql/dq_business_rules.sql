WITH failing (relation, check_name) AS (
    SELECT 'fct_messages', 'cost_sum' FROM exact_fact
        WHERE abs(total_cost - prompt_cost - completion_cost) > 0.00001
    UNION ALL SELECT 'fct_messages', 'token_sum' FROM exact_fact
        WHERE abs(total_tokens - prompt_tokens - completion_tokens) > 1
    UNION ALL SELECT 'stg_messages', 'before_conversation' FROM dq_messages_before_conversation
    UNION ALL SELECT 'raw_messages', 'token_bounds' FROM dq_token_bounds
    UNION ALL SELECT relation, 'time_fallback' FROM dq_time_fallbacks
    UNION ALL SELECT 'stg_models', 'price_range' FROM stg_models
        WHERE extracted_at >= TIMESTAMP '2026-03-14 19:15'
            AND (least(prompt_price_per_1k, completion_price_per_1k) < 0
                OR greatest(prompt_price_per_1k, completion_price_per_1k) > 1)
    UNION ALL SELECT 'stg_models', 'sentinel' FROM stg_models
        WHERE id = 'unknown_model' AND (is_active OR provider <> 'unknown_provider')
    UNION ALL SELECT 'stg_users', 'plan_range' FROM stg_users
        WHERE extracted_at >= TIMESTAMP '2026-03-14 19:15'
            AND start_of_newest_plan > end_of_newest_plan::TIMESTAMP
), limits (relation, check_name, warn_limit, error_limit) AS (
    VALUES ('fct_messages', 'cost_sum', 1, 1), ('fct_messages', 'token_sum', 1, 1),
        ('stg_messages', 'before_conversation', 5, 50), ('raw_messages', 'token_bounds', 5, 10),
        ('stg_conversations', 'time_fallback', 5, 50), ('stg_messages', 'time_fallback', 10, 100),
        ('stg_models', 'time_fallback', 1, 2), ('stg_users', 'time_fallback', 10, 100),
        ('stg_models', 'price_range', 1, 1), ('stg_models', 'sentinel', 1, 1),
        ('stg_users', 'plan_range', 1, 5)
)
SELECT relation, '*' AS column_name, check_name, coalesce(n, 0) AS failures,
    if(failures >= error_limit, 'error', if(failures >= warn_limit, 'warn', 'pass')) AS status
FROM limits
LEFT JOIN (SELECT *, count(*) AS n FROM failing GROUP BY ALL) USING (relation, check_name)
