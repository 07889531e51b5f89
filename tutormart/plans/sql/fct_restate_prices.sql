WITH judged AS (
    SELECT *, least(prompt_price_per_1k, completion_price_per_1k) < 0
        OR greatest(prompt_price_per_1k, completion_price_per_1k) > 1 AS faulty
    FROM dim_models
), corrected AS (
    SELECT DISTINCT ON (bad.model_id, bad.version_no) bad.model_id, bad.version_no,
        good.prompt_price_per_1k::DECIMAL(24, 5) * 0.001 AS prompt_price,
        good.completion_price_per_1k::DECIMAL(24, 5) * 0.001 AS completion_price
    FROM judged bad
    JOIN judged good ON good.model_id = bad.model_id AND good.version_no > bad.version_no
    WHERE bad.faulty AND NOT good.faulty
    ORDER BY good.version_no
)
SELECT message_id, date_key, model_id, total_cost::DOUBLE AS old_total_cost,
    (prompt_tokens * prompt_price)::DOUBLE AS prompt_cost,
    (completion_tokens * completion_price)::DOUBLE AS completion_cost,
    (prompt_tokens * prompt_price + completion_tokens * completion_price)::DOUBLE AS total_cost
FROM exact_fact JOIN corrected USING (model_id, version_no)
