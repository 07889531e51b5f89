SELECT DISTINCT ON (user_id)
    md5(coalesce(user_id::VARCHAR, 'unknown_user')) AS user_sk, coalesce(rating, 3) AS latest_rating
FROM raw_app_reviews
WHERE coalesce(rating, 3) BETWEEN 1 AND 5
ORDER BY coalesce(created_at, extracted_at) DESC, id DESC NULLS FIRST, rating DESC NULLS FIRST
