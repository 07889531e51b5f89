SELECT kind, lag_days, count(*) AS arrivals,
    sum(count(*)) OVER (PARTITION BY kind ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY kind) AS cumulative_share
FROM (
    SELECT kind, least(greatest(
        floor(date_diff('microsecond', created_at, arrived_at) / 86400e6), 0), 30)::INT AS lag_days
    FROM (
        SELECT 'message', id, min(extracted_at) FROM stg_messages GROUP BY id
        UNION ALL
        SELECT 'review', message_id, extracted_at FROM (SELECT DISTINCT * FROM raw_message_reviews)
    ) AS arrived (kind, message_id, arrived_at)
    JOIN fct_messages USING (message_id)
)
GROUP BY kind, lag_days
