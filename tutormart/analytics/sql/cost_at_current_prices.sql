SELECT f.model_id, count(*) AS messages, sum(total_cost)::DOUBLE AS billed_cost,
    sum(prompt_tokens * prompt_price_per_1k::DECIMAL(24, 5)
        + completion_tokens * completion_price_per_1k::DECIMAL(24, 5))::DOUBLE / 1000
        AS current_cost,
    current_cost / nullif(billed_cost, 0) AS cost_ratio
FROM exact_fact f LEFT JOIN dim_models v ON v.model_id = f.model_id AND v.is_current
GROUP BY f.model_id
