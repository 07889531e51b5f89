WITH target AS (SELECT * FROM until(fct_messages, '2026-03-14 19:15'))
SELECT f.message_id, f.date_key, t.date_key AS old_date_key,
    CASE WHEN t.message_id IS NULL THEN 'insert'
         WHEN f IS NOT DISTINCT FROM t THEN 'unchanged'
         ELSE 'update' END AS merge_action,
    (SELECT max(created_at) - INTERVAL 3 DAY FROM target) AS cutoff
FROM fct_messages f
LEFT JOIN target t ON t.message_id = f.message_id
WHERE f.created_at >= ALL (SELECT created_at - INTERVAL 3 DAY FROM target)
