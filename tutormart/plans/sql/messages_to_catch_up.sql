SELECT m.id, m.extracted_at
FROM raw_messages m
WHERE m.extracted_at::DATE IN (
        SELECT extracted_at::DATE FROM raw_messages WHERE extracted_at > '2026-03-08 19:15')
    OR coalesce(m.created_at, m.extracted_at) >= (
        SELECT min(s.clock) FROM model_states s
        WHERE s.id = m.model_id AND s.change_type IS NOT NULL AND s.extracted_at >= (
            SELECT min(extracted_at)::DATE FROM raw_models WHERE extracted_at > '2026-03-08 19:15'))
