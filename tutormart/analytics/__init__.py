"""Reports on the star schema.

Each report is a DataFrame transformation paired with an entry point that accepts either a directory
of raw tables or a built warehouse.
"""
