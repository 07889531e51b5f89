SELECT * FROM fct_messages
