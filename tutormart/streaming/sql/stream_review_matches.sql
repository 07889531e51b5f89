SELECT DISTINCT message_id, model_id, m.created_at AS sent_at, r.id AS review_id, rating, category,
    reviewed_at
FROM stg_messages m JOIN valid_message_reviews r ON r.message_id = m.id
WHERE reviewed_at BETWEEN m.created_at AND m.created_at + INTERVAL 3 DAY
