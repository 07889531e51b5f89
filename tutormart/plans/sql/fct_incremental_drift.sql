SELECT f.message_id, f.date_key, if(i.message_id IS NULL, 'missing', 'stale') AS drift,
    if(i.message_id IS NULL, NULL, array_to_string(
        [name FOR name IN json_keys(to_json(f))
            IF (to_json(f) ->> name) IS DISTINCT FROM (to_json(i) ->> name)], ','))
        AS changed_columns,
    f.total_cost, i.total_cost AS loaded_total_cost
FROM fct_messages f
LEFT JOIN fct_messages_incremental i ON i.message_id = f.message_id
WHERE f IS DISTINCT FROM i
