SELECT 'source' AS suite, * FROM dq_source_checks
UNION ALL SELECT 'staging', * FROM dq_staging_checks
UNION ALL SELECT 'marts', * FROM dq_mart_checks
UNION ALL SELECT 'rules', * FROM dq_business_rules
