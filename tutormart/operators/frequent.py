"""Single-pass heavy hitter detection with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values are hashed into shards with one sketch each, so that no single task merges all sketches.
_SHARDS = 32

# A sketch that tracks m values overcounts by less than 3 / m of its shard's rows. This factor adds
# headroom for a skewed shard whose rare values account for four times the expected share of rows.
_TRACKED_PER_UNIT_ERROR = 12


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find the non-null values that account for more than ``min_share`` of the non-null rows.

    Returns the column with ``estimated_rows`` and the exact ``total_rows``. Estimates never
    undercount, and overcount by at most ``error`` times the total, so values just below the
    threshold may be included. ``error`` should be at most half of ``min_share``.
    """
    sketch_size = max(64, math.ceil(_TRACKED_PER_UNIT_ERROR / (error * _SHARDS)))
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(F.expr(f"pmod(xxhash64({column}), {_SHARDS})"))
        .agg(
            F.expr("count(*) AS shard_rows"),
            F.expr(
                f"approx_top_k({column}, {sketch_size}, {sketch_size}) AS candidates"
            ),
        )
        .selectExpr(
            "sum(shard_rows) AS total_rows",
            "flatten(collect_list(candidates)) AS items",
        )
        .selectExpr(f"inline(items) AS ({column}, estimated_rows)", "total_rows")
        .filter(f"estimated_rows > total_rows * {min_share}D")
    )
