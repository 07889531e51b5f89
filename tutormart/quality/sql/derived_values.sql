-- Every value of every staging relation and mart, as text.
WITH records (relation, record) AS (
    SELECT 'stg_users', to_json(t) FROM stg_users t
    UNION ALL SELECT 'stg_plans', to_json(t) FROM stg_plans t
    UNION ALL SELECT 'stg_models', to_json(t) FROM stg_models t
    UNION ALL SELECT 'stg_conversations', to_json(t) FROM stg_conversations t
    UNION ALL SELECT 'stg_messages', to_json(t) FROM stg_messages t
    UNION ALL SELECT 'stg_message_reviews', to_json(t) FROM stg_message_reviews t
    UNION ALL SELECT 'stg_app_reviews', to_json(t) FROM stg_app_reviews t
    UNION ALL SELECT 'dim_users', to_json(t) FROM dim_users t
    UNION ALL SELECT 'dim_models', to_json(t) FROM dim_models t
    UNION ALL SELECT 'dim_date', to_json(t) FROM dim_date t
    UNION ALL SELECT 'fct_messages', to_json(t) FROM fct_messages t
)
SELECT relation, column_name, record ->> column_name AS value
FROM records, unnest(json_keys(record)) AS names (column_name)
