"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutormart.session import get_shuffle_partitions


def hash_position(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random position in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    position: Column,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows in each group; 1 gives a zero-based rank.

    Rows are ordered by ``position``, which should be uniform over [0, 1), then by ``tiebreakers``.
    That range is split into one slice per shuffle partition. Rows are sorted only within their
    slice, and only slice totals are combined across a group. Group columns must not be null.
    """
    sliced = df.withColumns({"_position": position, "_value": value}).withColumn(
        "_slice", F.floor(F.col("_position") * get_shuffle_partitions(df.sparkSession))
    )
    slice_keys = [*group_cols, "_slice"]
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("_value").alias("_value"))
        .select(
            *slice_keys, _exclusive_prefix_sum(group_cols, ["_slice"]).alias("_earlier")
        )
    )
    prefix_sum = F.col("_earlier") + _exclusive_prefix_sum(
        slice_keys, ["_position", *tiebreakers]
    )
    return sliced.join(slice_offsets, slice_keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def _exclusive_prefix_sum(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_value").over(window) - F.col("_value")
