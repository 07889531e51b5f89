-- Every raw message with the faults that the daily limits count.
SELECT *,
    prompt_tokens::BIGINT + completion_tokens IS NOT NULL
        AND (prompt_tokens < 1 OR completion_tokens < 0) AS bad_tokens,
    reason IS NULL AND (created_at IS NULL OR created_at = extracted_at) AS time_fallback
FROM judged_messages
