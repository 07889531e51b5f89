WITH target AS (
    SELECT message_id, date_key, model_id, total_tokens, created_at
    FROM until(fct_messages, '2026-03-14 19:15')
), batch AS (
    SELECT message_id, date_key, model_id, total_tokens, total_cost, created_at
    FROM fct_messages
    WHERE created_at >= ALL (SELECT created_at - INTERVAL 3 DAY FROM target)
)
SELECT * FROM batch UNION ALL BY NAME SELECT * FROM target ANTI JOIN batch USING (message_id)
