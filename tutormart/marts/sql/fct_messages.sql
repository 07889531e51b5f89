SELECT * EXCLUDE (sent_model_id, version_no) REPLACE (
    prompt_cost::DOUBLE AS prompt_cost,
    completion_cost::DOUBLE AS completion_cost,
    total_cost::DOUBLE AS total_cost)
FROM exact_fact
