SELECT * FROM (VALUES
    ('stg_users', 'newest_plan_id', 'stg_plans', 'id'),
    ('stg_conversations', 'user_sk', 'stg_users', 'user_sk'),
    ('stg_app_reviews', 'user_sk', 'stg_users', 'user_sk'),
    ('stg_messages', 'conversation_sk', 'stg_conversations', 'conversation_sk'),
    ('stg_messages', 'model_id', 'stg_models', 'id'),
    ('stg_message_reviews', 'message_id', 'stg_messages', 'id'),
    ('fct_messages', 'conversation_sk', 'stg_conversations', 'conversation_sk'),
    ('fct_messages', 'model_sk', 'dim_models', 'model_sk'),
    ('fct_messages', 'user_sk', 'dim_users', 'user_sk'),
    ('fct_messages', 'date_key', 'dim_date', 'date_key')
) AS declared (relation, column_name, parent, parent_column)
