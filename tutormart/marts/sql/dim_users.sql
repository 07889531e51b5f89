SELECT user_id, user_sk, newest_plan_id,
    if(newest_plan_id = 'unknown_plan', 'unknown_plan_type',
        (SELECT max(plan_type) FROM stg_plans WHERE id = newest_plan_id)) AS newest_plan_type,
    start_of_newest_plan, end_of_newest_plan,
    (SELECT latest_rating FROM stg_app_reviews r WHERE r.user_sk = u.user_sk) AS latest_rating
FROM stg_users u
