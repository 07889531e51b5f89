SELECT DISTINCT ON (id) *
FROM delivered_reviews
WHERE id IS NOT NULL
ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
