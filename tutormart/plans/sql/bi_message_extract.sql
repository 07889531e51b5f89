SELECT message_id, date_key, week_start_date, month_start_date, user_sk, newest_plan_type,
    latest_rating, f.model_id, provider, is_model_active, is_error, total_tokens, total_cost,
    message_rating
FROM fct_messages f
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_users USING (user_sk)
LEFT JOIN dim_models v
    ON v.model_id = f.model_id AND valid_from <= created_at AND created_at < valid_to
