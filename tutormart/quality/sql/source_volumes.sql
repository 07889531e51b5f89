SELECT source_name, extracted_at::DATE AS load_date, count(*) AS row_count,
    max(extracted_at) AS last_extracted_at
FROM (
    SELECT 'raw_users' AS source_name, extracted_at FROM raw_users
    UNION ALL SELECT 'raw_plans', extracted_at FROM raw_plans
    UNION ALL SELECT 'raw_models', extracted_at FROM raw_models
    UNION ALL SELECT 'raw_user_subscriptions', extracted_at FROM raw_user_subscriptions
    UNION ALL SELECT 'raw_conversations', extracted_at FROM raw_conversations
    UNION ALL SELECT 'raw_messages', extracted_at FROM raw_messages
    UNION ALL SELECT 'raw_message_reviews', extracted_at FROM raw_message_reviews
    UNION ALL SELECT 'raw_app_reviews', extracted_at FROM raw_app_reviews
)
GROUP BY ALL
