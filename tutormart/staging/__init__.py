"""Staging: validated views of the raw tables with defaults and keys, and no message text or PII.

Every relation filters before it selects the latest row, so an invalid newer row never supersedes a
valid older one.
"""
