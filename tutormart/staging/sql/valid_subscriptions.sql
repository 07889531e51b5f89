SELECT *, md5(user_id::VARCHAR) AS user_sk, coalesce(start_time, extracted_at) AS start_at
FROM raw_user_subscriptions
WHERE user_id IS NOT NULL AND start_at <= coalesce(end_time, 'infinity')
