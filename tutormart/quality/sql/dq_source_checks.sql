WITH limits (relation, warn_limit, error_limit) AS (
    VALUES ('raw_users', 1, 1), ('raw_plans', 1, 1), ('raw_models', 1, 1),
        ('raw_user_subscriptions', 1, 1), ('raw_conversations', 1, 25), ('raw_messages', 10, 100),
        ('raw_message_reviews', 1, 100), ('raw_app_reviews', 1, 100)
), ids (relation, id) AS (
    SELECT 'raw_users', id::VARCHAR FROM raw_users
    UNION ALL SELECT 'raw_plans', id FROM raw_plans
    UNION ALL SELECT 'raw_models', id FROM raw_models
        WHERE extracted_at = (SELECT max(extracted_at) FROM raw_models)
    UNION ALL SELECT 'raw_user_subscriptions', id::VARCHAR FROM raw_user_subscriptions
    UNION ALL SELECT 'raw_conversations', id FROM raw_conversations
    UNION ALL SELECT 'raw_messages', id FROM raw_messages
    UNION ALL SELECT 'raw_message_reviews', id::VARCHAR FROM raw_message_reviews
    UNION ALL SELECT 'raw_app_reviews', id::VARCHAR FROM raw_app_reviews
), counted AS (
    SELECT * FROM limits LEFT JOIN (SELECT *, count(*) AS n FROM ids GROUP BY ALL) USING (relation)
), results (relation, check_name, failures) AS (
    SELECT relation, 'not_null', coalesce(max(n) FILTER (id IS NULL), 0) FROM counted GROUP BY ALL
    UNION ALL SELECT relation, 'unique', count(id) FILTER (n > 1) FROM counted GROUP BY ALL
    UNION ALL SELECT 'raw_plans', 'accepted_values', count(DISTINCT id) FROM raw_plans
        WHERE id NOT IN ('plan_free', 'plan_basic', 'plan_ultra')
)
SELECT relation, 'id' AS column_name, check_name, failures,
    if(failures >= error_limit, 'error', if(failures >= warn_limit, 'warn', 'pass')) AS status
FROM results JOIN limits USING (relation)
