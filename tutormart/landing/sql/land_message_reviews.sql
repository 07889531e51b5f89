SELECT DISTINCT ON (id) *
FROM (SELECT * FROM delivered_reviews UNION ALL BY NAME SELECT * FROM raw_message_reviews)
WHERE id IS NOT NULL
ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
