SELECT DISTINCT * FROM stg_messages
