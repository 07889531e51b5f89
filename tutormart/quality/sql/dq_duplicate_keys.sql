SELECT source_name, id, count(*) AS copies,
    count(DISTINCT json_merge_patch(record, '{"extracted_at": null}')) AS variants,
    min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM (
    SELECT 'raw_messages', id, extracted_at, to_json(t) FROM raw_messages t
    UNION ALL SELECT 'raw_conversations', id, extracted_at, to_json(t) FROM raw_conversations t
    UNION ALL SELECT 'raw_message_reviews', id::VARCHAR, extracted_at, to_json(t)
        FROM raw_message_reviews t
    UNION ALL SELECT 'raw_app_reviews', id::VARCHAR, extracted_at, to_json(t) FROM raw_app_reviews t
) AS events (source_name, id, extracted_at, record)
WHERE id IS NOT NULL
GROUP BY source_name, id
HAVING copies > 1
