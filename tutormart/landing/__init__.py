"""Ingest source data into the raw layer without applying business rules."""
