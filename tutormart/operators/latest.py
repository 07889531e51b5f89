"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_greatest(*columns: str) -> list[str]:
    """Return sort expressions for the columns that rank null above every other value."""
    return [expr for column in columns for expr in (f"{column} IS NULL", column)]


def build_ranking_struct(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by ``order_by``, then by the remaining columns in order."""
    sort_fields = [
        expr if expr in columns else f"{expr} AS _rank_{i}"
        for i, expr in enumerate(order_by)
    ]
    tie_breakers = [column for column in columns if column not in order_by]
    return F.expr(f"struct({', '.join(sort_fields + tie_breakers)})")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row that ranks highest for each key by the SQL expressions in ``order_by``.

    Nulls rank lowest (but see ``nulls_greatest``), and null keys form one group. The remaining
    columns break ties from left to right, so the result does not depend on input order. This is an
    aggregation, so each task emits one row per key regardless of the number of duplicates.
    ``aggregates`` are computed over all rows of the key and appended as extra columns.
    """
    columns = df.columns
    latest_row = F.max(
        build_ranking_struct([c for c in columns if c not in keys], order_by)
    )
    return (
        df.groupBy(*keys)
        .agg(
            latest_row.alias("_winner"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .selectExpr(*[c if c in keys else f"_winner.{c}" for c in columns], *aggregates)
    )
