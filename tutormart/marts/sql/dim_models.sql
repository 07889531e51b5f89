SELECT model_sk, id AS model_id, version_no, provider, is_active AS is_model_active, updated_at,
    prompt_price_per_1k, completion_price_per_1k, valid_from,
    coalesce(v.valid_to, TIMESTAMP '2100-12-31 23:59:59') AS valid_to,
    v.valid_to IS NULL AS is_current
FROM models_snapshot v
