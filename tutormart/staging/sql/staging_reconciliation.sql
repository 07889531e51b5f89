SELECT relation, raw_rows, raw_rows - valid AS rejected, valid - kept AS superseded,
    added::BIGINT AS added, staged_rows
FROM (
    SELECT 'stg_messages', count(*), count(*) - count(reason), count(*) - count(reason), 0,
        (SELECT count(*) FROM stg_messages)
    FROM judged_messages
    UNION ALL
    SELECT 'stg_conversations', count(*), count(id), count(id), 1,
        (SELECT count(*) FROM stg_conversations)
    FROM raw_conversations
    UNION ALL
    SELECT 'stg_users', (SELECT count(*) FROM raw_user_subscriptions), count(*),
        count(DISTINCT user_id), 1, (SELECT count(*) FROM stg_users)
    FROM valid_subscriptions
    UNION ALL
    SELECT 'stg_plans', (SELECT count(*) FROM raw_plans), count(*) - 1, count(*) - 1, 1, count(*)
    FROM stg_plans
    UNION ALL
    SELECT 'stg_models', count(*), count(*),
        count(*) FILTER (extracted_at = (SELECT max(extracted_at) FROM raw_models)), 1,
        (SELECT count(*) FROM stg_models)
    FROM raw_models
    UNION ALL
    SELECT 'stg_message_reviews', (SELECT count(*) FROM raw_message_reviews), count(*),
        count(DISTINCT message_id), 0, (SELECT count(*) FROM stg_message_reviews)
    FROM valid_message_reviews
    UNION ALL
    SELECT 'stg_app_reviews', (SELECT count(*) FROM raw_app_reviews), count(*),
        count(DISTINCT [user_id]), 0, (SELECT count(*) FROM stg_app_reviews)
    FROM raw_app_reviews WHERE coalesce(rating, 3) BETWEEN 1 AND 5
) AS tallies (relation, raw_rows, valid, kept, added, staged_rows)
