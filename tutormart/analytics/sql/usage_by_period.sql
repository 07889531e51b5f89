SELECT grain, date_trunc(grain, date_day)::DATE AS period_start, count(*) AS messages,
    count(DISTINCT known_user) AS users, sum(prompt_tokens)::BIGINT AS prompt_tokens,
    sum(completion_tokens)::BIGINT AS completion_tokens, sum(total_cost)::DOUBLE AS total_cost
FROM dated_fact, unnest(['week', 'month', 'quarter', 'year']) AS grains (grain)
GROUP BY ALL
