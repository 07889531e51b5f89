SELECT sent_model_id,
    CASE WHEN sent_model_id = 'unknown_model' THEN 'no_model'
         WHEN sent_model_id NOT IN (SELECT model_id FROM dim_models) THEN 'not_in_catalog'
         WHEN created_at < ALL (SELECT valid_from FROM dim_models WHERE model_id = sent_model_id)
             THEN 'before_first_version'
         ELSE 'unlisted' END AS reason,
    count(*) AS messages, sum(total_tokens)::BIGINT AS total_tokens, min(created_at) AS first_at,
    max(created_at) AS last_at
FROM exact_fact
WHERE model_id = 'unknown_model'
GROUP BY 1, 2
