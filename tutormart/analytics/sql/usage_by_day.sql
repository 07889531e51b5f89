SELECT date_day, count(message_id) AS messages, count(*) FILTER (is_error) AS errors,
    coalesce(sum(f.total_tokens), 0)::BIGINT AS total_tokens,
    coalesce(sum(f.total_cost), 0)::DOUBLE AS total_cost,
    coalesce(sum(sum(f.total_tokens)) OVER (ORDER BY date_day ROWS 6 PRECEDING), 0)::BIGINT
        AS tokens_7d,
    coalesce(sum(sum(f.total_cost))
        OVER (PARTITION BY date_trunc('month', date_day) ORDER BY date_day), 0)::DOUBLE
        AS cost_month_to_date
FROM dim_date LEFT JOIN dated_fact f USING (date_day)
WHERE date_day BETWEEN (SELECT min(date_day) FROM dated_fact)
    AND (SELECT max(date_day) FROM dated_fact)
GROUP BY date_day
