"""Merges a batch into a stored table. Each merge returns a draft for the caller to publish.

A merge shuffles and writes only the data its batch affects. The table's key column is scanned with
a Bloom filter of the batch's keys, replaced rows get tombstones, and new rows are appended. A
partition is rewritten only once a significant share of its rows has been deleted.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutormart.operators.frames import align_schema
from tutormart.operators.key_filter import (
    prefilter_by_keys,
    build_duplicate_key_filter,
    split_by_bloom_filter,
    filter_by_keys,
)
from tutormart.operators.latest import get_latest_per_key, build_ranking_struct
from tutormart.session import run_concurrently
from tutormart.storage.scratch import Scratch
from tutormart.storage.table import ROW_LOCATION_COLUMNS, Table

# A partition is rewritten once it has one tombstone per this many rows. This bounds the amortized
# write amplification to that many written rows per changed row.
ROWS_PER_TOMBSTONE = 5

# Up to this size, shuffling the whole batch is faster than finding the rows that need a shuffle.
MAX_ROWS_SHUFFLED_WHOLE = 250_000

# A write without a shuffle may create two files per partition, plus one per this many rows.
ROWS_PER_EXTRA_FILE = 50_000


class KeyViolationError(ValueError):
    """Raised when a unique key contains null or duplicate values."""


@dataclass(frozen=True)
class MergeResult:
    """The merged draft, with the counts of inserted and replaced rows."""

    draft: Table
    inserted: int
    replaced: int


def require_unique_key(df: DataFrame, key: str) -> int:
    """Return the row count, or raise ``KeyViolationError`` if any key is null or duplicated."""
    row_count, non_null_count, distinct_count = df.selectExpr(
        "count(*)", f"count({key})", f"count(DISTINCT {key})"
    ).first()
    if row_count != distinct_count:
        raise KeyViolationError(
            f"{key} is null in {row_count - non_null_count} rows and repeats in {non_null_count - distinct_count}"
        )
    return row_count


def count_rows_by_partition(table: Table, df: DataFrame) -> dict[Any, int]:
    """Count the rows of ``df`` that belong to each partition of the table."""
    partition = F.expr(f"{table.partition_by or 'CAST(NULL AS INT)'} AS partition")
    return dict(df.groupBy(partition).count().collect())


def read_rows_by_keys(
    table: Table, keys: DataFrame, key: str, partitions: Iterable[Any] | None = None
) -> DataFrame:
    """Read the stored rows whose key is in ``keys``, including their row location columns."""
    return table.locate(lambda df: filter_by_keys(df, keys, key), partitions)


def upsert(
    table: Table, batch: DataFrame, key: str, deleting: DataFrame | None = None
) -> MergeResult:
    """Replace stored rows that match a batch key and insert the unmatched batch rows.

    A replaced row may move to another partition. The table adopts the batch's schema: new columns
    are null in existing rows, and columns missing from the batch are dropped. A batch with null or
    duplicate keys is rejected. Stored rows whose key is in ``deleting`` are deleted and counted as
    replaced.
    """
    if not table.folders:
        draft = table.overwrite(batch)
        return MergeResult(
            draft, inserted=require_unique_key(draft.read(), key), replaced=0
        )
    with Scratch(table.spark) as scratch:
        batch = scratch.keep(batch)
        keys = (
            batch if deleting is None else batch.select(key).union(deleting.select(key))
        )
        batch_count, partition_counts, deletes = run_concurrently(
            table.spark,
            lambda: require_unique_key(batch, key),
            lambda: count_rows_by_partition(table, table.scan()),
            lambda: scratch.keep(
                _select_row_locations(table, read_rows_by_keys(table, keys, key))
            ),
        )
        draft, replaced_count = _apply_deletes_and_inserts(
            table, partition_counts, deletes, batch
        )
        return MergeResult(draft, batch_count - replaced_count, replaced_count)


def upsert_latest(
    table: Table,
    batch: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    is_unique: bool = False,
    is_stored: bool = False,
) -> Table:
    """Upsert a batch, keeping each key's latest stored or incoming row by ``get_latest_per_key``.

    The result is the same even if batches contain duplicate keys, are replayed or arrive out of
    order. Keys must not be null. Set ``is_unique`` if the batch is already deduplicated by key.

    Set ``is_stored`` if the batch is a plain scan that can be repeated. For a large batch, only
    rows whose key is duplicated or already in the table are then shuffled by key.
    """
    with Scratch(table.spark) as scratch:
        unique_inserts = None
        if is_stored and batch.count() > MAX_ROWS_SHUFFLED_WHOLE:
            batch, unique_inserts = _split_duplicate_candidates(
                table, batch, key, scratch
            )
        if not is_unique:
            batch = get_latest_per_key(batch, [key], order_by)
        if not table.folders:
            return table.overwrite(
                _group_for_write(table, batch, unique_inserts), is_grouped=True
            )
        batch = scratch.keep(batch)
        partition_counts, upserts = run_concurrently(
            table.spark,
            lambda: count_rows_by_partition(table, table.scan()),
            lambda: scratch.keep(_select_rows_to_upsert(table, batch, key, order_by)),
        )
        deletes = upserts.filter("_beaten IS NOT NULL").select("_beaten.*")
        return _apply_deletes_and_inserts(
            table,
            partition_counts,
            deletes,
            upserts.select(batch.columns),
            unique_inserts,
        )[0]


def append_distinct(table: Table, batch: DataFrame) -> Table:
    """Append the distinct batch rows that are not yet in the table. Stored rows never change.

    Identical rows share a partition, so only the partitions present in the batch are compared.
    """
    if not table.folders:
        return table.overwrite(batch.distinct())
    with Scratch(table.spark) as scratch:
        batch = scratch.keep(batch.distinct())
        return table.append(
            batch.subtract(table.read(count_rows_by_partition(table, batch)))
        )


def update_columns(table: Table, changes: DataFrame, key: str) -> Table:
    """Update columns of stored rows by key, without adding or removing rows.

    ``changes`` has one row per key, with the row's current partition and the new values. It is
    read several times.
    """
    affected_partitions = count_rows_by_partition(table, changes)
    if not affected_partitions:
        return table
    value_columns = [
        column for column in changes.columns if column not in (key, table.partition_by)
    ]
    with Scratch(table.spark) as scratch:
        updated_df = scratch.keep(
            read_rows_by_keys(table, changes, key, affected_partitions)
            .drop(*value_columns)
            .join(changes.select(key, *value_columns), key)
        )
        partition_counts = count_rows_by_partition(
            table, table.scan(affected_partitions)
        )
        return _apply_deletes_and_inserts(
            table, partition_counts, updated_df, align_schema(updated_df, table.schema)
        )[0]


def _select_row_locations(table: Table, df: DataFrame) -> DataFrame:
    return df.select(*ROW_LOCATION_COLUMNS, *filter(None, [table.partition_by]))


def _split_duplicate_candidates(
    table: Table, batch: DataFrame, key: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split the batch into rows whose key may be a duplicate and rows with a new, unique key.

    The latter are returned already grouped for writing.
    """
    keys = batch.select(key)
    if table.folders:
        keys = keys.union(prefilter_by_keys(table.scan().select(key), keys, key))
    bloom_filter, is_grouped = run_concurrently(
        table.spark,
        lambda: scratch.keep(build_duplicate_key_filter(keys, key)),
        lambda: _can_write_without_shuffle(table, batch),
    )
    candidates_df, unique_df = split_by_bloom_filter(batch, bloom_filter, key)
    return candidates_df, (
        table.unsorted(unique_df) if is_grouped else table.grouped(unique_df)
    )


def _can_write_without_shuffle(table: Table, df: DataFrame) -> bool:
    """Return whether writing one file per input task and partition stays within the file limit."""
    task_partitions = df.selectExpr(
        "spark_partition_id() AS task", f"{table.partition_by or 0} AS part"
    )
    max_files = f"2 * count(DISTINCT part) + nvl(sum(count), 0) / {ROWS_PER_EXTRA_FILE}"
    return (
        task_partitions.groupBy("task", "part")
        .count()
        .selectExpr(f"count(*) <= {max_files}")
        .first()[0]
    )


def _select_rows_to_upsert(
    table: Table, batch: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return batch rows that are new or supersede a stored row, with its location in ``_beaten``."""
    rank = build_ranking_struct(
        [column for column in batch.columns if column != key], order_by
    )
    new_fields = [
        field for field in batch.schema if field.name not in table.schema.names
    ]
    existing_df = read_rows_by_keys(table, batch, key).withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in new_fields}
    )
    location = F.struct(*_select_row_locations(table, existing_df).columns)
    existing_df = existing_df.select(
        key, rank.alias("_rival"), location.alias("_beaten")
    )
    should_upsert = F.isnull("_rival") | (rank > F.col("_rival"))
    return batch.join(existing_df, key, "left").filter(should_upsert).drop("_rival")


def _group_for_write(
    table: Table, df: DataFrame, grouped_df: DataFrame | None
) -> DataFrame:
    """Group ``df`` for writing and union it with the already grouped ``grouped_df``, if given."""
    return (
        table.grouped(df)
        if grouped_df is None
        else grouped_df.unionByName(table.grouped(df))
    )


def _apply_deletes_and_inserts(
    table: Table,
    partition_counts: Mapping[Any, int],
    deletes: DataFrame,
    inserts: DataFrame,
    grouped_inserts: DataFrame | None = None,
) -> tuple[Table, int]:
    """Delete rows by location and insert new ones. Return the draft and the deleted row count.

    ``partition_counts`` holds the row count of each partition's files, which is available from
    Parquet metadata. ``grouped_inserts`` holds additional rows that need no shuffle to be written.
    """
    delete_counts = count_rows_by_partition(table, deletes)
    partitions_to_rewrite = {
        partition
        for partition, count in delete_counts.items()
        if (count + table.tombstones_in(partition)) * ROWS_PER_TOMBSTONE
        >= partition_counts[partition]
    }
    if partitions_to_rewrite:
        retained_df = table.locate(
            lambda df: df.join(deletes, list(ROW_LOCATION_COLUMNS), "anti"),
            partitions_to_rewrite,
        )
        inserts = inserts.unionByName(align_schema(retained_df, inserts.schema))
    if delete_counts.keys() - partitions_to_rewrite:
        # Tombstones in the rewritten partitions are discarded when those partitions are replaced.
        table = table.without(deletes, delete_counts)
    output_df = _group_for_write(table, inserts, grouped_inserts)
    return table.append(
        output_df, replacing=partitions_to_rewrite, is_grouped=True
    ), sum(delete_counts.values())
