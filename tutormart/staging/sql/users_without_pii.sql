SELECT md5(id::VARCHAR) AS user_sk, coalesce(created_at, extracted_at)::DATE AS signup_date,
    nullif(translate(trim(regexp_extract(email, '@([^@]*)$', 1), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email_domain,
    id::VARCHAR IN (SELECT user_id FROM stg_users) AS in_dimension
FROM raw_users
