SELECT f.message_id, f.date_key, t.date_key AS old_date_key,
    if(t.message_id IS NULL, 'insert', 'update') AS merge_action
FROM fct_messages f
LEFT JOIN until(fct_messages, '2026-03-08 19:15') t ON t.message_id = f.message_id
WHERE f IS DISTINCT FROM t
    AND f.message_id IN (SELECT id FROM messages_to_catch_up)
    AND f.message_id IN (SELECT id FROM stg_messages
        WHERE extracted_at >= (SELECT min(extracted_at) FROM messages_to_catch_up))
