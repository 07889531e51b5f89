SELECT user_sk, plan AS plan_id, start_at AS valid_from,
    lead(start_at) OVER (PARTITION BY user_sk ORDER BY start_at) AS valid_to
FROM (
    SELECT *
    FROM (
        SELECT DISTINCT ON (user_sk, start_at)
            user_sk, start_at, coalesce(plan_id, 'unknown_plan') AS plan
        FROM valid_subscriptions ORDER BY plan_id DESC NULLS FIRST
    )
    QUALIFY plan IS DISTINCT FROM lag(plan) OVER (PARTITION BY user_sk ORDER BY start_at)
)
