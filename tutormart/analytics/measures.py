"""Aggregate expressions and row filters shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutormart.functions.predicates import is_in_calendar, known_user


def message_count() -> Column:
    """Return the fact row count, aliased as ``messages``."""
    return F.expr("count(*) AS messages")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def distinct_user_count() -> Column:
    """Return the exact distinct count of known users, aliased as ``users``."""
    return F.count_distinct(F.when(known_user(), F.col("user_sk"))).alias("users")


def filter_to_calendar(fact: DataFrame) -> DataFrame:
    """Filter fact rows to the calendar dimension's date range and add ``date_day``."""
    return fact.filter(is_in_calendar()).withColumn(
        "date_day", F.expr("CAST(created_at AS DATE)")
    )
