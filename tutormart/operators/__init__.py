"""Generic DataFrame operators, independent of the tutor data model.

Column names must be plain SQL identifiers. Names that start with an underscore are reserved.
"""
