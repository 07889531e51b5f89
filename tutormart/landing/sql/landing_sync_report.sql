WITH delivered AS (
    SELECT *, if(stream_name = 'messages', object ->> 'id',
        try_cast(object ->> 'id' AS BIGINT)::VARCHAR) AS id
    FROM feed_objects WHERE stream_name IN ('messages', 'message_reviews')
), known (stream_name, id, sync_id) AS (
    SELECT stream_name, id, sync_id FROM delivered
    UNION ALL SELECT 'messages', id, NULL FROM raw_messages
    UNION ALL SELECT 'message_reviews', id::VARCHAR, NULL FROM raw_message_reviews
)
SELECT sync_id, stream_name, count(*) AS deliveries, count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (object IS NULL) AS malformed,
    count(DISTINCT record_id) FILTER (object IS NOT NULL AND id IS NULL) AS without_id,
    count(DISTINCT id) FILTER (NOT was_known) AS inserts,
    count(DISTINCT id) FILTER (was_known) AS updates
FROM (
    SELECT *, EXISTS (
        SELECT * FROM known k WHERE k.stream_name = d.stream_name AND k.id = d.id
            AND (k.sync_id IS NULL OR k.sync_id < d.sync_id)) AS was_known
    FROM delivered d
)
GROUP BY sync_id, stream_name
