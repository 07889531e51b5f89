SELECT date_day,
    if(p.plan_type IN ('Free', 'Basic', 'Ultra'), p.plan_type, 'unknown_plan_type') AS plan_type,
    count(*) AS subscriptions, count(DISTINCT user_id) AS subscribers
FROM valid_subscriptions s
JOIN dim_date ON start_at <= date_day AND date_day < coalesce(end_time, 'infinity')
LEFT JOIN raw_plans p ON p.id = s.plan_id
WHERE date_day <= DATE '2026-03-15'
GROUP BY ALL
