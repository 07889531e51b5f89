WITH RECURSIVE runs AS (
    SELECT step, TIMESTAMP '2025-11-30 19:15' + to_days(21 * step::INT) AS run_at
    FROM range(6) AS steps (step)
), seen AS (
    SELECT 0::BIGINT AS step, * FROM until(exact_fact, '2025-11-30 19:15')
    UNION ALL SELECT 1, * FROM until(exact_fact, '2025-12-21 19:15')
    UNION ALL SELECT 2, * FROM until(exact_fact, '2026-01-11 19:15')
    UNION ALL SELECT 3, * FROM until(exact_fact, '2026-02-01 19:15')
    UNION ALL SELECT 4, * FROM until(exact_fact, '2026-02-22 19:15')
    UNION ALL SELECT 5, * FROM until(exact_fact, '2026-03-15 19:15')
), stored (step, message_id, created_at, total_cost, action) AS (
    -- The row without a message keeps the recursion going while the table is empty.
    SELECT -1::BIGINT, NULL::VARCHAR, NULL::TIMESTAMP, NULL::DECIMAL(38, 8), 'kept'
    UNION ALL
    SELECT step + 1, message_id, arg_max(created_at, in_batch), arg_max(total_cost, in_batch),
        CASE WHEN max(in_batch) = 0 THEN 'kept' WHEN count(*) = 1 THEN 'inserted'
             ELSE 'replaced' END
    FROM (
        SELECT step, message_id, created_at, total_cost, 0 AS in_batch FROM stored
        UNION ALL
        SELECT before.step, message_id, created_at, total_cost, 1
        FROM (SELECT step, max(created_at) AS newest FROM stored GROUP BY step) before
        JOIN seen ON seen.step = before.step + 1
        WHERE newest IS NULL OR created_at >= newest - INTERVAL 3 DAY
    )
    WHERE step < 5
    GROUP BY step, message_id
)
SELECT run_at, lag(max(created_at)) OVER (ORDER BY run_at) - INTERVAL 3 DAY AS cutoff,
    count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'replaced') AS replaced,
    count(message_id) AS table_rows, coalesce(sum(total_cost), 0)::DOUBLE AS total_cost
FROM runs JOIN stored USING (step)
GROUP BY run_at
