"""Spark jobs that transform the raw tables of a chat tutor service into a validated star schema."""

__version__ = "0.1.0"
