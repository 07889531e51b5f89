SELECT DISTINCT ON (message_id) id, message_id, rating, category AS review_category
FROM valid_message_reviews
ORDER BY reviewed_at DESC, id DESC NULLS FIRST, rating DESC, category DESC
