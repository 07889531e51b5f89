-- The checks of staging and marts, which tolerate no failure.
WITH declared (relation, unique_columns, other_filled_columns) AS (
    VALUES ('stg_users', ['user_id', 'user_sk'], ['newest_plan_id', 'start_of_newest_plan']),
        ('stg_plans', ['id'], ['plan_type']),
        ('stg_models', ['id', 'model_sk'], ['provider', 'is_active', 'updated_at',
            'prompt_price_per_1k', 'completion_price_per_1k']),
        ('stg_conversations', ['id', 'conversation_sk'], ['user_sk', 'created_at']),
        ('stg_messages', ['id'], ['conversation_sk', 'model_id', 'prompt_tokens',
            'completion_tokens', 'is_error', 'created_at']),
        ('stg_message_reviews', ['id', 'message_id'], ['rating', 'review_category']),
        ('stg_app_reviews', ['user_sk'], ['latest_rating']),
        ('dim_users', ['user_id', 'user_sk'], []),
        ('dim_models', ['model_sk'], ['model_id']),
        ('dim_date', ['date_key'], []),
        ('fct_messages', ['message_id'], ['conversation_sk', 'model_sk', 'user_sk', 'date_key',
            'total_cost', 'total_tokens', 'created_at'])
), lists (relation, column_name, accepted) AS (
    VALUES ('stg_users', 'newest_plan_id',
            ['plan_free', 'plan_basic', 'plan_ultra', 'unknown_plan']),
        ('stg_plans', 'id', ['plan_free', 'plan_basic', 'plan_ultra', 'unknown_plan']),
        ('stg_plans', 'plan_type', ['Free', 'Basic', 'Ultra', 'unknown_plan_type']),
        ('stg_app_reviews', 'latest_rating', ['1', '2', '3', '4', '5']),
        ('stg_message_reviews', 'rating', ['like', 'dislike', '1_star', '5_star']),
        ('stg_message_reviews', 'review_category', ['Speed', 'Relevance', 'Formatting', 'Accuracy'])
), counted AS (
    SELECT relation, column_name, value, count(*) AS n FROM derived_values GROUP BY ALL
), results (relation, column_name, check_name, failures) AS (
    SELECT relation, column_name, 'not_null', coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT
    FROM (SELECT *, unnest(unique_columns || other_filled_columns) AS column_name FROM declared)
    LEFT JOIN counted USING (relation, column_name) GROUP BY ALL
    UNION ALL
    SELECT relation, column_name, 'unique', count(value) FILTER (n > 1)
    FROM (SELECT *, unnest(unique_columns) AS column_name FROM declared)
    LEFT JOIN counted USING (relation, column_name) GROUP BY ALL
    UNION ALL
    SELECT relation, column_name, 'accepted_values',
        count(value) FILTER (NOT list_contains(accepted, value))
    FROM lists LEFT JOIN counted USING (relation, column_name) GROUP BY ALL
    UNION ALL
    SELECT relation, column_name, 'relationships', coalesce(sum(row_count), 0)::BIGINT
    FROM declared_references LEFT JOIN dq_orphan_keys USING (relation, column_name) GROUP BY ALL
    UNION ALL
    SELECT 'fct_messages', 'total_cost', 'non_negative', count(*)
    FROM fct_messages WHERE total_cost < 0
    UNION ALL
    SELECT 'fct_messages', 'total_tokens', 'non_negative', count(*)
    FROM fct_messages WHERE total_tokens < 0
    UNION ALL
    SELECT 'fct_messages', '*', 'equal_rowcount',
        abs(count(*) - (SELECT count(*) FROM stg_messages))
    FROM fct_messages
    UNION ALL
    SELECT 'dim_users', '*', 'equal_rowcount', abs(count(*) - (SELECT count(*) FROM stg_users))
    FROM dim_users
)
SELECT *, if(failures > 0, 'error', 'pass') AS status FROM results
