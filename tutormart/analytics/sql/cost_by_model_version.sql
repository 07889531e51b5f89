SELECT model_id, version_no, v.model_sk, valid_from, valid_to, count(message_id) AS messages,
    coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
    coalesce(sum(prompt_cost), 0)::DOUBLE AS prompt_cost,
    coalesce(sum(completion_cost), 0)::DOUBLE AS completion_cost,
    coalesce(sum(total_cost), 0)::DOUBLE AS total_cost
FROM dim_models v LEFT JOIN exact_fact USING (model_id, version_no)
GROUP BY ALL
