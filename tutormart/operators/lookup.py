"""Left joins to a dimension that handle skewed join keys."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tutormart.operators.frequent import find_frequent_values
from tutormart.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# A key is hot if it exceeds both thresholds. Adaptive query execution handles milder skew.
HOT_KEY_SHARE = 0.005
HOT_KEY_ROWS = 500


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression that estimates the in-memory size of each row in bytes."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json({field.name})), 0)")
    return " + ".join(size_exprs)


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast limit."""
    (size_bytes,) = df.selectExpr(f"coalesce(sum({row_size_expr(df)}), 0)").first()
    return size_bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size allows it; otherwise a join shuffles ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the hot values of a key column. The share threshold limits the result to 400."""
    frequent_df = find_frequent_values(df, key, HOT_KEY_SHARE, error=HOT_KEY_SHARE / 2)
    return [
        row[key]
        for row in frequent_df.filter(f"estimated_rows > {HOT_KEY_ROWS}").collect()
    ]


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    hot: Sequence[Any] | None = None,
) -> DataFrame:
    """Left join ``df`` to ``dimension`` on ``key``, salting hot keys to avoid skew.

    The row count is preserved if the dimension has one row per key. Rows with a hot or null key
    are distributed across all tasks by a hash of ``spread_by``, and only the dimension rows of hot
    keys are replicated. If ``hot`` is omitted, an extra pass over ``df`` detects the hot keys. An
    incomplete list affects performance but never the result.
    """
    is_hot = F.col(key).isin(list(find_hot_keys(df, key) if hot is None else hot))
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    row_salt = F.expr(f"CAST(pmod(xxhash64({spread_by}), {num_salts}) AS INT)")
    dimension_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", F.when(is_hot | F.isnull(key), row_salt).otherwise(0))
        .join(
            dimension.withColumn("_salt", F.explode(dimension_salts)),
            [key, "_salt"],
            "left",
        )
        .selectExpr(
            *df.columns, *[column for column in dimension.columns if column != key]
        )
    )
