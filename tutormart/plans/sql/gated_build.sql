WITH RECURSIVE edges (relation, parent) AS (
    VALUES ('stg_users', 'raw_user_subscriptions'), ('stg_plans', 'raw_plans'),
        ('stg_models', 'raw_models'), ('stg_conversations', 'raw_conversations'),
        ('stg_messages', 'raw_messages'), ('stg_message_reviews', 'raw_message_reviews'),
        ('stg_app_reviews', 'raw_app_reviews'), ('models_snapshot', 'stg_models'),
        ('dim_models', 'models_snapshot'), ('dim_users', 'stg_users'), ('dim_users', 'stg_plans'),
        ('dim_users', 'stg_app_reviews'), ('fct_messages', 'stg_messages'),
        ('fct_messages', 'stg_conversations'), ('fct_messages', 'stg_message_reviews'),
        ('fct_messages', 'dim_models'), ('fct_messages', 'dim_date')
), sizes AS (
    SELECT relation, row_count FROM daily_build
    UNION ALL SELECT 'raw_users', count(*) FROM raw_users
    UNION ALL SELECT 'raw_plans', count(*) FROM raw_plans
    UNION ALL SELECT 'raw_models', count(*) FROM raw_models
    UNION ALL SELECT 'raw_user_subscriptions', count(*) FROM raw_user_subscriptions
    UNION ALL SELECT 'raw_conversations', count(*) FROM raw_conversations
    UNION ALL SELECT 'raw_messages', count(*) FROM raw_messages
    UNION ALL SELECT 'raw_message_reviews', count(*) FROM raw_message_reviews
    UNION ALL SELECT 'raw_app_reviews', count(*) FROM raw_app_reviews
), stopped (parent) AS (
    SELECT relation FROM quality_report WHERE status = 'error'
    UNION
    SELECT relation FROM edges JOIN stopped USING (parent)
), blocked AS (
    SELECT relation, min(parent) AS blocked_by FROM edges JOIN stopped USING (parent) GROUP BY ALL
)
SELECT relation,
    CASE WHEN blocked_by IS NOT NULL THEN 'skipped'
         WHEN relation IN (SELECT relation FROM quality_report WHERE status = 'error') THEN 'error'
         WHEN relation IN (SELECT relation FROM quality_report WHERE status = 'warn') THEN 'warn'
         ELSE 'pass' END AS status,
    blocked_by, if(blocked_by IS NULL, row_count, NULL) AS row_count
FROM sizes LEFT JOIN blocked USING (relation)
