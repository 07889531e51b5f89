SELECT id, extracted_at, issue
FROM (
    SELECT id, extracted_at, unnest([
        if(least(prompt_price_per_1k, completion_price_per_1k) < 0
            OR greatest(prompt_price_per_1k, completion_price_per_1k) > 1, 'price_range', NULL),
        if(prompt_price_per_1k + completion_price_per_1k IS NULL, 'price_missing', NULL),
        if(coalesce(updated_at, extracted_at) = extracted_at, 'time_fallback', NULL),
        if(updated_at < earlier.updated_at, 'time_went_back', NULL),
        if(updated_at = earlier.updated_at
            AND (provider, is_active, prompt_price_per_1k, completion_price_per_1k)
                IS DISTINCT FROM (earlier.provider, earlier.is_active, earlier.prompt_price_per_1k,
                    earlier.completion_price_per_1k), 'silent_change', NULL)
    ]) AS issue
    FROM (
        SELECT *, lag(m) OVER (PARTITION BY id ORDER BY extracted_at) AS earlier FROM raw_models m
    )
)
WHERE issue IS NOT NULL
