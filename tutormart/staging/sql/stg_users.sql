SELECT user_id::VARCHAR AS user_id, user_sk, coalesce(plan_id, 'unknown_plan') AS newest_plan_id,
    start_at AS start_of_newest_plan,
    strftime(end_time, '%Y-%m-%d %H:%M:%S.%f') AS end_of_newest_plan, extracted_at
FROM (
    SELECT DISTINCT ON (user_id) * FROM valid_subscriptions
    ORDER BY start_at DESC, plan_id DESC NULLS FIRST, end_time DESC NULLS FIRST, id DESC
)
UNION ALL
VALUES ('unknown_user', md5('unknown_user'), 'unknown_plan', TIMESTAMP '1900-01-01',
    '9999-12-31 23:59:59.000000', TIMESTAMP '1900-01-01 00:00:01')
