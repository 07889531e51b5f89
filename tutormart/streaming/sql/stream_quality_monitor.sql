SELECT *,
    CASE WHEN greatest(null_ids, time_fallbacks) >= 100 OR bad_tokens >= 10 THEN 'error'
         WHEN greatest(null_ids, time_fallbacks) >= 10 OR bad_tokens >= 5 THEN 'warn'
         ELSE 'pass' END AS status
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, extracted_at) - to_hours(6 * back) AS window_start,
        count(*) AS raw_rows, count(*) - count(id) AS null_ids,
        count(*) FILTER (bad_tokens) AS bad_tokens,
        count(*) FILTER (time_fallback) AS time_fallbacks
    FROM message_faults, range(4) AS windows (back)
    GROUP BY window_start
)
