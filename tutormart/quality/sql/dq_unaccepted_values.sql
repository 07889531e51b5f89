SELECT source_name, column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'raw_plans', 'id', id FROM raw_plans
        WHERE id NOT IN ('plan_free', 'plan_basic', 'plan_ultra')
    UNION ALL SELECT 'raw_user_subscriptions', 'plan_id', plan_id FROM raw_user_subscriptions
        WHERE plan_id NOT IN ('plan_free', 'plan_basic', 'plan_ultra')
    UNION ALL SELECT 'raw_plans', 'plan_type', plan_type FROM raw_plans
        WHERE plan_type NOT IN ('Free', 'Basic', 'Ultra')
    UNION ALL SELECT 'raw_app_reviews', 'rating', rating::VARCHAR FROM raw_app_reviews
        WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'raw_message_reviews', 'rating', rating FROM raw_message_reviews
        WHERE rating NOT IN ('like', 'dislike', '1_star', '5_star')
    UNION ALL SELECT 'raw_message_reviews', 'category', category FROM raw_message_reviews
        WHERE category NOT IN ('Speed', 'Relevance', 'Formatting', 'Accuracy')
) AS strays (source_name, column_name, bad_value)
GROUP BY ALL
