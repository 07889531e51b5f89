SELECT source_name, max_loaded_at,
    date_diff('microsecond', max_loaded_at, TIMESTAMP '2026-03-15 19:15') / 3600e6 AS age_hours,
    CASE WHEN age_hours <= warn_after THEN 'pass' WHEN age_hours <= error_after THEN 'warn'
         ELSE 'error' END AS status
FROM (
    SELECT 'raw_messages', max(extracted_at), 24, 48 FROM raw_messages
    UNION ALL SELECT 'raw_conversations', max(extracted_at), 24, 48 FROM raw_conversations
    UNION ALL SELECT 'raw_user_subscriptions', max(extracted_at), 24, 48 FROM raw_user_subscriptions
    UNION ALL SELECT 'raw_users', max(extracted_at), 96, 192 FROM raw_users
    UNION ALL SELECT 'raw_app_reviews', max(extracted_at), 96, 192 FROM raw_app_reviews
    UNION ALL SELECT 'raw_message_reviews', max(extracted_at), 96, 192 FROM raw_message_reviews
) AS sources (source_name, max_loaded_at, warn_after, error_after)
