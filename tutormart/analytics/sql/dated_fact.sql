-- The fact rows that the calendar covers. `known_user` is null unless the user is a real one.
SELECT *, nullif(user_sk, md5('unknown_user')) AS known_user
FROM exact_fact JOIN dim_date USING (date_key)
