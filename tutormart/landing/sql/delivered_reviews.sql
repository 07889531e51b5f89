SELECT try_cast(object ->> 'id' AS BIGINT) AS id, object ->> 'message_id' AS message_id,
    object ->> 'rating' AS rating, object ->> 'category' AS category, created_at, extracted_at
FROM feed_objects
WHERE stream_name = 'message_reviews'
