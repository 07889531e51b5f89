SELECT relation, layer, row_count, count(*) FILTER (status = 'warn') AS warnings,
    count(*) FILTER (status = 'error') AS errors
FROM (
    SELECT 'stg_users', 'staging', count(*) FROM stg_users
    UNION ALL SELECT 'stg_plans', 'staging', count(*) FROM stg_plans
    UNION ALL SELECT 'stg_models', 'staging', count(*) FROM stg_models
    UNION ALL SELECT 'stg_conversations', 'staging', count(*) FROM stg_conversations
    UNION ALL SELECT 'stg_messages', 'staging', count(*) FROM stg_messages
    UNION ALL SELECT 'stg_message_reviews', 'staging', count(*) FROM stg_message_reviews
    UNION ALL SELECT 'stg_app_reviews', 'staging', count(*) FROM stg_app_reviews
    UNION ALL SELECT 'models_snapshot', 'snapshots', count(*) FROM models_snapshot
    UNION ALL SELECT 'dim_users', 'marts', count(*) FROM dim_users
    UNION ALL SELECT 'dim_models', 'marts', count(*) FROM dim_models
    UNION ALL SELECT 'dim_date', 'marts', count(*) FROM dim_date
    UNION ALL SELECT 'fct_messages', 'marts', count(*) FROM fct_messages
) AS built (relation, layer, row_count)
LEFT JOIN quality_report USING (relation)
GROUP BY relation, layer, row_count
