SELECT date_trunc('month', later.valid_from)::DATE AS month_start, earlier.plan_id AS from_plan,
    later.plan_id AS to_plan, count(*) AS moves, count(DISTINCT later.user_sk) AS users,
    avg(date_diff('microsecond', earlier.valid_from, earlier.valid_to)) / 86400e6
        AS mean_days_before
FROM user_plan_history earlier
JOIN user_plan_history later
    ON later.user_sk = earlier.user_sk AND later.valid_from = earlier.valid_to
GROUP BY ALL
