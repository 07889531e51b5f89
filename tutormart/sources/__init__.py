"""Readers for the raw tables, the JSON replication feed and the operational database."""
