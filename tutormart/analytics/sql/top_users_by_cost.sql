SELECT month_start_date AS month_start,
    coalesce(newest_plan_type, 'unknown_plan_type') AS plan_type,
    row_number() OVER (PARTITION BY month_start, plan_type
        ORDER BY sum(f.total_cost) DESC, user_sk)::INT AS cost_rank,
    user_sk, count(*) AS messages, sum(f.total_cost)::DOUBLE AS total_cost
FROM dated_fact f JOIN dim_users USING (user_sk)
WHERE known_user IS NOT NULL
GROUP BY month_start, plan_type, user_sk
QUALIFY cost_rank <= 10
