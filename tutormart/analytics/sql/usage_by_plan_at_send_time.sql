SELECT date_trunc('month', created_at)::DATE AS month_start, plan_id, count(*) AS messages,
    count(DISTINCT nullif(user_sk, md5('unknown_user'))) AS users,
    sum(total_tokens)::BIGINT AS total_tokens, sum(total_cost)::DOUBLE AS total_cost
FROM fact_with_plan
GROUP BY ALL
