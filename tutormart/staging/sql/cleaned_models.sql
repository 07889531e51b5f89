-- The rows of all extracts with their defaults and version keys.
SELECT id,
    md5(id || strftime(coalesce(updated_at, extracted_at), ' - %Y-%m-%d %H:%M:%S.%f')) AS model_sk,
    coalesce(provider, id) AS provider, coalesce(is_active, false) AS is_active,
    coalesce(updated_at, extracted_at) AS updated_at,
    coalesce(prompt_price_per_1k, 0.0) AS prompt_price_per_1k,
    coalesce(completion_price_per_1k, 0.0) AS completion_price_per_1k, extracted_at
FROM raw_models
