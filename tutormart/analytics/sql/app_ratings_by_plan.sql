SELECT coalesce(newest_plan_type, 'unknown_plan_type') AS plan_type, count(*) AS users,
    count(latest_rating) AS rated_users, count(*) FILTER (latest_rating IN (1, 2)) AS low_ratings,
    count(*) FILTER (latest_rating IN (4, 5)) AS high_ratings, avg(latest_rating) AS mean_rating
FROM dim_users
WHERE user_id <> 'unknown_user'
GROUP BY ALL
