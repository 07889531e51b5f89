SELECT id, plan_type FROM raw_plans WHERE plan_type IN ('Free', 'Basic', 'Ultra')
UNION ALL
VALUES ('unknown_plan', 'unknown_plan_type')
