SELECT message_id, date_key, message_rating AS old_rating, message_review_category AS old_category,
    rating AS new_rating, review_category AS new_category
FROM until(fct_messages, '2026-03-08 19:15')
JOIN stg_message_reviews USING (message_id)
WHERE (old_rating, old_category) IS DISTINCT FROM (new_rating, new_category)
