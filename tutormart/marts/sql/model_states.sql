-- Each model's state after each extract, found by applying the extracts one at a time.
WITH RECURSIVE extracts AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS step
    FROM cleaned_models GROUP BY extracted_at
), states (id, step, extracted_at, change_type, open_edit, version_no, clock) AS (
    SELECT DISTINCT id, 0::BIGINT, NULL::TIMESTAMP, NULL::VARCHAR, NULL::TIMESTAMP, 0,
        NULL::TIMESTAMP
    FROM cleaned_models WHERE id <> 'unknown_model'
    UNION ALL
    SELECT id, step, extracted_at, change,
        if(change IS NULL, open_edit, updated_at),
        version_no + if(change <> 'deleted', 1, 0),
        if(change IS NULL, clock, greatest(clock, coalesce(updated_at, extracted_at)))
    FROM (
        SELECT s.id, e.step, e.extracted_at, s.open_edit, s.version_no, s.clock, m.updated_at,
            CASE WHEN m.id IS NULL THEN if(s.open_edit IS NULL, NULL, 'deleted')
                 WHEN s.version_no = 0 THEN 'new'
                 WHEN s.open_edit IS NULL THEN 'returned'
                 WHEN m.updated_at > s.open_edit THEN 'changed'
            END AS change
        FROM states s
        JOIN extracts e ON e.step = s.step + 1
        LEFT JOIN cleaned_models m ON m.id = s.id AND m.extracted_at = e.extracted_at
    )
)
SELECT * FROM states
