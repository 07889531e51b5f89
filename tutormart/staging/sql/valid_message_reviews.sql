SELECT *, coalesce(created_at, extracted_at) AS reviewed_at
FROM raw_message_reviews
WHERE message_id IS NOT NULL
    AND rating IN ('like', 'dislike', '1_star', '5_star')
    AND category IN ('Speed', 'Relevance', 'Formatting', 'Accuracy')
