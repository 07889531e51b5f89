SELECT d.*, count(*) AS messages, count(DISTINCT known_user) AS users,
    sum(total_tokens)::BIGINT AS total_tokens
FROM dim_date d JOIN dated_fact USING (date_key)
GROUP BY ALL
