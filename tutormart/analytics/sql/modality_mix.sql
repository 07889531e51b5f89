SELECT coalesce(input, 'all') AS input_kind, coalesce(answer, 'all') AS answer_kind,
    count(*) AS messages, avg(total_tokens) AS mean_tokens, sum(total_cost)::DOUBLE AS total_cost
FROM (
    SELECT *, ['none', 'text', 'file', 'both'] AS kinds,
        kinds[1 + is_user_prompt::INT + 2 * is_user_uploaded_file::INT] AS input,
        kinds[1 + is_model_answer_text::INT + 2 * is_model_answer_file::INT] AS answer
    FROM exact_fact
)
GROUP BY CUBE (input, answer)
HAVING count(*) > 0
