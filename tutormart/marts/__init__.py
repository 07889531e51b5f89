"""Star schema: the model history, three dimension tables and the message fact table."""
