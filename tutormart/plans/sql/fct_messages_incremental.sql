WITH run_1 AS (
    SELECT * FROM until(fct_messages, '2026-03-13 19:15')
), batch_2 AS (
    SELECT * FROM until(fct_messages, '2026-03-14 19:15')
    WHERE created_at >= ALL (SELECT created_at - INTERVAL 3 DAY FROM run_1)
), run_2 AS (
    SELECT * FROM batch_2 UNION ALL SELECT * FROM run_1 ANTI JOIN batch_2 USING (message_id)
), batch_3 AS (
    SELECT * FROM until(fct_messages, '2026-03-15 19:15')
    WHERE created_at >= ALL (SELECT created_at - INTERVAL 3 DAY FROM run_2)
)
SELECT * FROM batch_3 UNION ALL SELECT * FROM run_2 ANTI JOIN batch_3 USING (message_id)
