SELECT * EXCLUDE (valid_rows),
    CASE WHEN greatest(null_ids, duplicate_ids, time_fallbacks) >= 100 OR bad_tokens >= 10
             THEN 'error'
         WHEN greatest(null_ids, duplicate_ids, time_fallbacks) >= 10 OR bad_tokens >= 5 THEN 'warn'
         ELSE 'pass' END AS status,
    if(status = 'error', 0, valid_rows) AS published_rows
FROM (
    SELECT extracted_at::DATE AS load_date, count(*) AS raw_rows, count(*) - count(id) AS null_ids,
        count(DISTINCT id) FILTER (copies > 1) AS duplicate_ids,
        count(*) FILTER (bad_tokens) AS bad_tokens,
        count(*) FILTER (time_fallback) AS time_fallbacks,
        count(*) - count(reason) AS valid_rows
    FROM (
        SELECT *, count(*) OVER (PARTITION BY extracted_at::DATE, id) AS copies FROM message_faults
    )
    GROUP BY load_date
)
