"""Detects which source partitions (days or syncs) have changed since a job last ran.

A cursor misses late-arriving rows. Per-partition digests detect them in a single scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each partition value, as a string, to its row count and the sum of its row hashes.
Digests = dict[str, str]


def compute_partition_digests(df: DataFrame, partition_expr: str) -> Digests:
    """Compute an order-independent digest per value of the SQL expression ``partition_expr``."""
    hashed_df = df.selectExpr(
        f"{partition_expr} AS part", "CAST(xxhash64(*) AS DECIMAL(20)) AS row_hash"
    )
    totals_df = hashed_df.groupBy("part").agg(F.count("*"), F.sum("row_hash"))
    return {
        str(value): f"{count}:{hash_sum}"
        for value, count, hash_sum in totals_df.collect()
    }


def find_changed_partitions(current: Digests, previous: Digests | None) -> list[str]:
    """Return the new or modified partitions. Deleted partitions are not included."""
    return sorted(
        partition
        for partition, digest in current.items()
        if (previous or {}).get(partition) != digest
    )
