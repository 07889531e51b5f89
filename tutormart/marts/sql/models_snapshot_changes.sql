SELECT s.id, s.extracted_at, s.change_type,
    closing.prompt_price_per_1k AS old_prompt_price,
    opening.prompt_price_per_1k AS new_prompt_price,
    closing.completion_price_per_1k AS old_completion_price,
    opening.completion_price_per_1k AS new_completion_price
FROM model_states s
LEFT JOIN models_snapshot opening
    ON opening.id = s.id AND opening.version_no = if(s.change_type = 'deleted', NULL, s.version_no)
LEFT JOIN models_snapshot closing
    ON closing.id = s.id AND closing.version_no = CASE s.change_type
        WHEN 'changed' THEN s.version_no - 1 WHEN 'deleted' THEN s.version_no END
WHERE s.change_type IS NOT NULL
