SELECT 'raw_users' AS source_name, id::VARCHAR AS id, extracted_at FROM raw_users
UNION ALL
SELECT 'raw_plans', id, extracted_at FROM raw_plans
UNION ALL
SELECT 'raw_models', id, extracted_at FROM raw_models
WHERE extracted_at = (SELECT max(extracted_at) FROM raw_models)
