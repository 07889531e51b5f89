SELECT id, prompt_tokens, completion_tokens, extracted_at
FROM message_faults
WHERE bad_tokens AND extracted_at >= TIMESTAMP '2026-03-14 19:15'
