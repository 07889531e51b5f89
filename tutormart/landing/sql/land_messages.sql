SELECT DISTINCT ON (id) *
FROM (SELECT * FROM delivered_messages UNION ALL BY NAME SELECT * FROM raw_messages)
WHERE id IS NOT NULL
ORDER BY extracted_at DESC, COLUMNS(*) DESC NULLS LAST
