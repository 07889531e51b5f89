SELECT id, user_id, start_at, nullif(reach, 'infinity') AS covered_until,
    if(reach > start_at, 'overlap', 'gap') AS issue
FROM (
    SELECT *, max(coalesce(end_time, 'infinity')) OVER (PARTITION BY user_id ORDER BY start_at, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM valid_subscriptions
)
WHERE reach <> start_at
UNION ALL
SELECT id, user_id, coalesce(start_time, extracted_at) AS start_at, NULL, 'reversed'
FROM raw_user_subscriptions
WHERE user_id IS NOT NULL AND end_time < start_at
