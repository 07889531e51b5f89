-- The fact with the plan that each sender had at the time.
SELECT f.*, coalesce(plan_id, 'unknown_plan') AS plan_id
FROM exact_fact f
LEFT JOIN user_plan_history h ON h.user_sk = f.user_sk
    AND valid_from <= created_at AND created_at < coalesce(valid_to, 'infinity')
